"""Words that tell what a site is about, by topic, for judging addresses.

Each line is one term: the name it is reported by, then its other forms and spellings. Strict terms hardly
ever stand in the address of a harmless page. Site terms have harmless uses in the path of a page, but as
part of a host name they say what the whole site offers. Soft terms have harmless uses everywhere; words
that often meet in harmless addresses are forms of one term, so that they count once.
"""

from __future__ import annotations

_ADULT = """
porn porns porno pornos porntube pornstar pornstars pornhub youporn pornographic pornography pornografia pornographie
xxx xxxx
hentai hentais
camgirl camgirls camboy camboys camwhore camwhores
sexcam sexcams livesex sexchat sexchats webcamsex
sextube sexvideo sexvideos sexfilm sexfilms sexfilme sexkontakte
xvideos xnxx xhamster redtube brazzers chaturbate onlyfansleak onlyfansleaks
blowjob blowjobs
handjob handjobs
footjob footjobs
rimjob rimjobs rimming
deepthroat deepthroats deepthroating
creampie creampies
cumshot cumshots cumslut cumsluts
bukkake bukkakes
gangbang gangbangs gangbanged gangbanging
threesome threesomes
fuck fucks fucked fucker fuckers fucking fuckbuddy fuckbuddies motherfucker motherfuckers
cunt cunts
slut sluts slutty
whore whores whoring
milf milfs
gilf gilfs
upskirt upskirts
downblouse downblouses
fetish fetishes fetishist fetishists
bdsm
femdom
bondage
dildo dildos dildoes
vibrator vibrators
buttplug buttplugs
strapon strapons
fleshlight fleshlights
masturbate masturbates masturbated masturbating masturbation masturbator masturbators
orgasm orgasms orgasmic
orgy orgies
titty titties tits
boob boobs boobies
pussy pussies
shemale shemales
ladyboy ladyboys
stripper strippers
striptease stripteases
nudist nudists
voyeur voyeurs voyeurism voyeuristic
erotica erotic erotico erotique erotik erotisch
escorts escorting escortservice escortgirl escortgirls
callgirl callgirls
brothel brothels bordell bordelle
prostitute prostitutes prostitution
hooker hookers
swinger swingers
incest incestuous
bestiality zoophilia
jailbait jailbaits
nsfw
putas follando culonas
salope salopes
ficken gefickt
"""

_GAMBLING = """
casino casinos kasino kasinos
gambling gamble gambles gambled gambler gamblers
betting sportsbetting
sportsbook sportsbooks
bookmaker bookmakers bookie bookies
blackjack blackjacks
roulette roulettes
baccarat
slotmachine slotmachines
videopoker pokerroom pokerrooms
jackpot jackpots
freespin freespins
apuestas tragamonedas
sportwetten gluecksspiel glücksspiel spielautomat spielautomaten
scommesse
"""

_MEDICINES = """
viagra viagras
cialis
levitra
sildenafil
tadalafil
vardenafil
kamagra
xanax alprazolam
valium diazepam
ambien zolpidem
tramadol
oxycontin oxycodone
vicodin hydrocodone
percocet
adderall
phentermine
modafinil
"""

_PIRACY = """
warez
keygen keygens keygenerator
serialz crackz appz gamez
nulled
"""

_SITES = """
adult adults
sex sexes sexy sexo sexe
nude nudes nudity naked nackt desnuda desnudas
escort
topless
hardcore
babe babes hottie hotties
horny
busty
cam cams webcam webcams
hookup hookups
bet bets bettor bettors
wager wagers wagered wagering
poker pokers
slot slots
bingo bingos
lotto lottos
pill pills
steroid steroids
payday paydays
torrent torrents torrenting
crack cracks cracked cracking
"""

_SOFT = """
sexual sexually
amateur amateurs
mature
lesbian lesbians
teen teens
anal
cock cocks
dick dicks
penis penises
vagina vaginas
nipple nipples
butt butts ass asses
cum cums cumming
strip strips stripping
lingerie
kinky kink kinks
spank spanks spanked spanking
seduce seduces seduced seducing
lolita lolitas
dating singles flirt flirts flirting
uncensored
lottery lotteries
croupier croupiers
bonus bonuses payout payouts
cheap cheaper cheapest discount discounts discounted
replica replicas counterfeit counterfeits
enlargement enlargements
erectile potency
loan loans lender lenders lending
pirate pirates pirated piracy
serial serials activator activators unlocker unlockers
"""


def _terms(*topics: str) -> tuple[str, ...]:
    return tuple(line for topic in topics for line in topic.strip().split("\n"))


STRICT_TERMS = _terms(_ADULT, _GAMBLING, _MEDICINES, _PIRACY)
SITE_TERMS = _terms(_SITES)
SOFT_TERMS = _terms(_SOFT)
