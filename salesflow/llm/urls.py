"""URL filtering by host rules and by a weighted vocabulary.

A rule names a host and the beginning of a path; it holds for the host and its subdomains, and the longest
fitting rule decides.  Other URLs are judged by their words: an Aho-Corasick automaton finds all terms in one
pass, a term counts only if no letter or digit adjoins it (in hosts, digits may), and a URL is blocked for one strict term
or for several different soft ones.  A soft term in the host says more about a site than one in the path.

Hosts run words together (``onlinecasino``, ``viagra24``), so strict words are also listed joined to words that sellers put
before and after them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .executors import arrow_udf


HOST_WEIGHT = 2  # of a soft term in the host; one elsewhere weighs 1


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str  # allow or block


# Terms that mark adult, gambling and pill-selling sites by themselves, in English, German, French and Spanish.
STRICT_TERMS = (
    "bdsm", "blowjob", "bukkake", "camgirl", "camgirls", "camsex", "creampie", "cumshot", "deepthroat", "erotik", "fetish", "gangbang",
    "hardcore-sex", "hentai", "milf", "milfs", "porn", "porno", "pornos", "pornographie", "pornography", "pornografia", "sexcam", "sexcams",
    "sexchat", "sexkontakte", "sexshop", "sexvideo", "sexvideos", "striptease", "xxx", "plan-cul", "putas", "follando", "ficken",
    "baccarat", "blackjack", "bookmaker", "bookmakers", "casino", "free-bet", "free-bets", "free-spins", "gambling", "roulette",
    "slot-machine", "slot-machines", "sportsbook", "sports-betting", "videopoker",
    "gluecksspiel", "glücksspiel", "spielautomaten", "spielbank", "spielothek", "sportwetten", "wettanbieter",
    "jeux-d-argent", "machines-a-sous", "paris-sportifs", "apuestas", "ruleta", "tragamonedas", "tragaperras",
    "cialis", "kamagra", "levitra", "sildenafil", "tadalafil", "viagra", "no-prescription", "rezeptfrei-bestellen", "sans-ordonnance", "sin-receta",
)
# Terms of the same subjects that also have harmless uses, and are telling together.
SOFT_TERMS = (
    "adult", "erotic", "erotica", "escort", "escorts", "naked", "nude", "nudes", "sex", "sexe", "sexo", "sexy", "nackt", "nue", "nues", "desnuda", "desnudas",
    "bet", "bets", "betting", "bingo", "bonus", "casinos", "jackpot", "lottery", "lotto", "loterie", "loteria", "poker", "slots", "wager", "wetten",
    "pills", "pharmacy", "apotheke", "pharmacie", "farmacia", "potenzmittel", "prescription", "rezeptfrei", "steroids", "tramadol", "xanax",
)
# Names of sites of these subjects.
SITE_NAMES = (
    "bangbros", "brazzers", "chaturbate", "livejasmin", "onlyfans", "pornhub", "redtube", "spankbang", "stripchat", "tube8", "xhamster", "xnxx",
    "xvideos", "youporn", "bet365", "betfair", "betsson", "betway", "bwin", "draftkings", "fanduel", "ladbrokes", "pokerstars", "tipico", "unibet",
)
# Words that hosts join to a strict term, before or after it.
JOINED_WORDS = (
    "best", "big", "buy", "cheap", "club", "free", "gratis", "hd", "hot", "hub", "kaufen", "land", "live", "mega", "my", "net", "online", "order",
    "planet", "royal", "shop", "site", "star", "store", "super", "top", "tube", "tv", "vegas", "video", "videos", "vip", "web", "win", "world", "zone",
)


def with_compounds(terms: Sequence[str], joined: Sequence[str] = JOINED_WORDS) -> list[str]:
    """The terms, and those of one word also written together with each of ``joined``, on either side."""
    single = [t for t in terms if "-" not in t]
    return [*terms, *(w + t for t in single for w in joined), *(t + w for t in single for w in joined)]


def _vocabulary(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton | None:
    terms = {t.lower(): False for t in soft} | {t.lower(): True for t in strict}
    found = ahocorasick.Automaton()
    for term, alone in terms.items():
        found.add_word(term, (term, alone))
    found.make_automaton()
    return found if terms else None


def _blocked(url: str, host: str, vocabulary: ahocorasick.Automaton | None, needed: int) -> bool:
    url, soft = url.lower(), {}
    start = url.find("://") + 3 if host else 0
    end = start + len(host)
    for last, (term, alone) in vocabulary.iter(url) if vocabulary else ():
        first = last - len(term) + 1
        in_host = start <= first and last < end
        inside = str.isalpha if in_host else str.isalnum
        if (first and inside(url[first - 1])) or inside(url[last + 1:last + 2]):
            continue
        if alone:
            return True
        soft[term] = max(soft.get(term, 0), HOST_WEIGHT if in_host else 1)
    return len(soft) > 1 and sum(soft.values()) >= needed


def _fitting_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule for the host or a domain above it whose path begins the URL's."""
    best = None
    while host:
        for rule in rules.get(host, ()):
            if path.startswith(rule.path) and (best is None or len(rule.host + rule.path) > len(best.host + best.path)):
                best = rule
        host = host.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), strict: Sequence[str] = (*with_compounds(STRICT_TERMS), *SITE_NAMES),
               soft: Sequence[str] = SOFT_TERMS, soft_needed: int = 3) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages`` from its column ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; the path from
    there to ``?``, ``#`` or the end.  Both are empty if the URL is null or has no ``://``.  ``rule`` is the fitting
    rule's host and path, or null where the vocabulary decided: one of ``strict``, or two or more of ``soft`` that together
    weigh ``soft_needed``, blocks.  Of equal rules the first counts.  Rules and
    terms are sent to every task, so keep them to what fits in memory, some hundred thousand.
    """

    @arrow_udf("struct<rule: string, verdict: string>")
    def verdicts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary, by_host = _vocabulary(strict, soft), {}
        for rule in rules:
            by_host.setdefault(rule.host, []).append(rule)
        for urls, hosts, paths in batches:
            names, found = [], []
            for url, host, path in zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()):
                rule = _fitting_rule(host, path, by_host)
                names.append(rule.host + rule.path if rule else None)
                found.append(rule.verdict if rule else "block" if _blocked(url or "", host, vocabulary, soft_needed) else "allow")
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.string())], ["rule", "verdict"])

    def part(group: int):
        # (?s) and the leading lazy run find the first "://", also after line breaks.
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    pages = pages.withColumns({"host": F.translate(part(1), upper, lower), "path": part(2)})
    return (pages.withColumn("_found", verdicts("url", "host", "path"))
            .withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found"))
