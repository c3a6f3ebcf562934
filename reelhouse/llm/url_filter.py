"""Judge URLs by rules for sites and by a vocabulary of telling words."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.url_terms import SITE_TERMS, SOFT_TERMS, STRICT_TERMS
from reelhouse.llm.words import batch

SOFT_NEEDED = 2  # different terms, as each also stands in harmless URLs

_JUDGED = pa.schema([("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()),
                     ("verdict", pa.string()), ("strict_terms", pa.list_(pa.string())), ("soft_terms", pa.list_(pa.string()))])


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.split("?", 1)[0].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


class SiteRules:
    """Verdicts by site: a rule fits its host, every subdomain, and the paths that start with its own."""

    def __init__(self, rules: Mapping[str, str]):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule))

    def longest(self, host: str, path: str) -> str | None:
        """The longest rule that fits; of equally long ones that with the longer host."""
        fitting, suffix = [], host
        while suffix:
            fitting += [(len(rule), len(suffix), rule) for start, rule in self.by_host.get(suffix, ()) if path.startswith(start)]
            suffix = suffix.partition(".")[2]
        return max(fitting)[2] if fitting else None


def _vocabulary(strict: Sequence[str], site: Sequence[str], soft: Sequence[str]) -> Automaton:
    """Finds every form of the terms, with the term's name, whether it is strict in a host name, and elsewhere."""
    automaton = Automaton()
    for terms, in_host, elsewhere in ((soft, False, False), (site, True, False), (strict, True, True)):
        for forms in (term.lower().split() for term in terms):
            for form in forms:
                automaton.add_word(form, (form, forms[0], in_host, elsewhere))
    automaton.make_automaton()
    return automaton


def _words_in(url: str, automaton: Automaton) -> tuple[set[str], set[str]]:
    """The distinct strict and soft terms of which a form stands in the URL as a whole word."""
    hard: set[str] = set()
    mild: set[str] = set()
    host_end = url.find("://") + 3 + len(split_url(url)[0])
    for end, (form, term, in_host, elsewhere) in automaton.iter(url):
        start = end + 1 - len(form)
        if not url[end + 1:end + 2].isalnum() and not (start and url[start - 1].isalnum()):
            (hard if (in_host if end < host_end else elsewhere) else mild).add(term)
    return hard, mild - hard


def judge_urls(pages: DataFrame, rules: Mapping[str, str], strict: Sequence[str] = STRICT_TERMS,
               site: Sequence[str] = SITE_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_needed: int = SOFT_NEEDED) -> DataFrame:
    """For each row of ``pages(page_id, url)``: host, path, rule, verdict and the terms found.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest one that fits decides. Without
    one, the vocabulary blocks a URL with any strict term or ``soft_needed`` different soft terms. Site
    terms are strict in the host and soft elsewhere. A term is a word and its other forms, with spaces
    between; it is reported by the first. A missing URL has an empty host and path and is allowed.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites, automaton = SiteRules(rules), _vocabulary(strict, site, soft)
        for b in batches:
            rows = []
            for page, url in zip(b["page_id"].to_pylist(), b["url"].to_pylist(), strict=True):
                host, path = split_url(url)
                rule = sites.longest(host, path)
                hard, mild = _words_in((url or "").lower(), automaton) if len(automaton) else (set(), set())
                verdict = rules[rule] if rule else "block" if hard or len(mild) >= soft_needed else "allow"
                rows.append((page, host, path, rule, verdict, sorted(hard), sorted(mild)))
            yield batch(_JUDGED, *(zip(*rows, strict=True) if rows else [[]] * len(_JUDGED)))

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, "
               "strict_terms array<string>, soft_terms array<string>")
