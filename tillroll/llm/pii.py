"""Personal data found by several weak labelers whose votes are aggregated.

Patterns propose spans. E-mail and network addresses, card numbers that pass
the check digit and international phone numbers are certain enough to stand.
Weaker candidates (national phone and id numbers, names after a greeting or
title or with a known given name) are put to a vote of three kinds of
labelers: the shape of the span, a gazetteer, and the words before it. Expectation-maximisation estimates how
reliable each labeler is from the vote patterns of all candidates, and its
posteriors train the classifier that decides on the candidates. Everything that touches a
document is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents
from tillroll.workspace import cut_lineage

#: Kinds that stand on their own. Possessive repeats and the lookbehinds keep long runs of letters or digits linear.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that come before a name: titles belong to it, greetings and announcements don't.
TITLES = "Mr|Ms|Mrs|Dr|Herr|Frau|Señor|Señora|Monsieur|Madame"
GREETINGS = ("Dear|Hello|Hi|Hallo|Liebe|Lieber|Bonjour|Cher|Chère|Hola|Querido|Querida|Estimado|Estimada|Contact|contact|Name|name|Kontakt|"
             "Nom|nom|Nombre|nombre|Contacto|contacto")
#: Gazetteer: card issuers' first digits, area codes in use, given names; id numbers never start as listed.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
AREA_CODES = ("020 030 040 069 089 0121 0131 0141 0151 0161 0211 0221 0231 0341 0351 0511 0711 0911 "
              "201 202 206 212 213 214 215 216 301 303 305 310 312 313 314 401 404 407 408 410 412 414 415 416 501 502 503 504 505 512 513 "
              "514 515 516 601 602 604 612 614 615 616 617 619 646 650 702 703 704 713 714 716 717 718 800 801 802 803 804 805 808 816 818 901 902 904 914 917 919")
GIVEN_NAMES = """
    Alice Amy Andrew Anna Anthony Barbara Charles Christopher Daniel David Donald Elizabeth Emily Emma George James Jennifer Jessica John Joseph
    Karen Laura Linda Margaret Mark Mary Matthew Michael Nancy Oliver Patricia Paul Peter Richard Robert Sarah Steven Susan Thomas William
    Andreas Anja Birgit Claudia Dieter Franz Friedrich Hans Heike Helga Jens Julia Jürgen Karl Katharina Klaus Lukas Monika Petra Sabine Stefan Ursula Uwe Wolfgang
    Antoine Camille Catherine Chloé Claire François Françoise Henri Isabelle Jacques Jean Louis Luc Marie Michel Nathalie Nicolas Philippe Pierre Sophie Sylvie
    Alejandro Ana Antonio Carlos Carmen Diego Elena Fernando Isabel Javier Jose José Juan Lucía Luis Manuel Maria María Miguel Pablo Pedro Rosa Sofía Teresa
"""
UNUSED_IDS = r"^(000|666|9)"
#: One or two capitalised words.
NAME = r"\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?"
#: Kinds that the vote decides on, in the order in which they are tried.
WEAK = {
    "card_group": r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9(-])\(?[0-9]{3,4}\)?[\x20-][0-9]{3}[\x20-][0-9]{4}(?![0-9-])",
    "name": rf"\b(?=\p{{Lu}})(?:(?:{TITLES})\b\.?\x20{NAME}|(?<=\b(?:{GREETINGS})[:,]?\x20){NAME}|(?:{'|'.join(GIVEN_NAMES.split())})\x20\p{{Lu}}\p{{Ll}}+)",
}
#: Order in which spans that start together are written.
KINDS = (*BASE, *WEAK)

#: Words shortly before a span that announce personal data.
CONTEXT = rf"(?i)\b(phone|tel|call|mobile|fax|ssn|social security|passport|card|visa|from|telefon|karte|carte|tarjeta|{GREETINGS})\b"
CONTEXT_CHARS = 30
LABELERS = ("shape", "gazetteer", "context")


def spans_of(matches: str, gaps: str, rank: int) -> Column:
    """Span structs of a pattern's matches, from the texts of the matches and of the gaps before them."""
    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda match, gap: F.struct(match.alias("text"), F.length(gap).alias("gap")))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,rank:int,end:int,text:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["end"] + pair["gap"]
        end = begin + F.length(pair["text"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["text"].alias("text"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def valid(kind: str) -> Callable[[Column], Column]:
    """The test that a span of a certain kind must pass."""

    def test(span: Column) -> Column:
        digits = F.regexp_replace(span["text"], "[^0-9]", "")
        if kind == "ip":
            number = r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
            return F.forall(F.split(span["text"], r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(number))
        if kind == "card":
            return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)

    return test


def weak_rank(match: Column) -> Column:
    """Which weak kind a match of the joint pattern is."""
    rank = F.lit(len(KINDS) - 1)
    for name in reversed(list(WEAK)[:-1]):
        rank = F.when(match.rlike(f"^{WEAK[name]}$"), KINDS.index(name)).otherwise(rank)
    return rank


def votes(span: Column, text: Column) -> Column:
    """The span with one vote, 0 or 1, of each labeler."""
    digits, kind = F.regexp_replace(span["text"], "[^0-9]", ""), {name: span["rank"] == KINDS.index(name) for name in WEAK}
    shape = (F.when(kind["card_group"], F.call_function("luhn_check", digits)).when(kind["id_number"], ~digits.rlike("00$|0000$"))
             .when(kind["local_phone"], span["text"].rlike(r"^\("))
             .otherwise(span["text"].rlike(rf"^(?:(?:{TITLES})\b\.?\x20)?+\p{{Lu}}\p{{Ll}}+\x20")))
    gazetteer = (F.when(kind["card_group"], digits.rlike(ISSUERS)).when(kind["id_number"], ~digits.rlike(UNUSED_IDS))
                 .when(kind["local_phone"], F.regexp_extract(span["text"], "[0-9]+", 0).isin(AREA_CODES.split()))
                 .otherwise(F.arrays_overlap(F.split(span["text"], " "), F.array(*map(F.lit, GIVEN_NAMES.split())))))
    start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    context = F.substring(text, start + 1, span["start"] - start).rlike(CONTEXT)
    return F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"),
                    *(vote.cast("int").alias(name) for name, vote in zip(LABELERS, (shape, gazetteer, context))))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, the certain spans ``base`` and the voted spans ``weak`` of each document; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    patterns = BASE | {"weak": "|".join(f"(?:{pattern})" for pattern in WEAK.values())}
    found = docs.select("doc_id", text.alias("text"), *(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"{kind}_found")
                                                        for kind, pattern in patterns.items()))
    # the text is cut at the matches only where there are any
    cut = found.select("*", *(F.when(F.size(f"{kind}_found") > 0, F.split("text", pattern)).otherwise(F.array().cast("array<string>")).alias(f"{kind}_gaps")
                              for kind, pattern in patterns.items()))
    spans = cut.select("doc_id", "text", *(spans_of(f"{kind}_found", f"{kind}_gaps", i).alias(kind) for i, kind in enumerate(patterns)))
    kept = F.concat(*(F.filter(kind, valid(kind)) for kind in BASE))
    placed = spans.select("doc_id", "text", F.array_sort(F.transform(kept, lambda s: F.struct(s["start"], s["rank"], s["end"]))).alias("base"), "weak")
    free = placed.select("doc_id", "text", "base", F.filter(
        "weak", lambda span: ~F.exists("base", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))).alias("weak"))
    ranked = free.select("doc_id", "text", "base", F.transform("weak", lambda span: F.struct(
        span["start"].alias("start"), weak_rank(span["text"]).alias("rank"), span["end"].alias("end"), span["text"].alias("text"))).alias("weak"))
    return ranked.select("doc_id", "base", F.transform("weak", lambda span: votes(span, F.col("text"))).alias("weak"))


def estimate_reliability(patterns: Sequence[tuple[int, tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Posterior chance of each vote pattern (kind, votes, count) being personal data, by expectation-maximisation.

    Labelers are taken to err independently. Each starts as right four times in
    five, held by a few imagined votes so that small inputs do not flip them.
    """
    right = {1: [0.8] * len(LABELERS), 0: [0.2] * len(LABELERS)}
    share = dict.fromkeys((kind for kind, _, _ in patterns), 0.5)
    posteriors: list[float] = []
    for _ in range(rounds):
        posteriors = []
        for kind, cast, _ in patterns:
            chance = {1: share[kind], 0: 1 - share[kind]}
            for truth, rates in right.items():
                for vote, rate in zip(cast, rates):
                    chance[truth] *= rate if vote else 1 - rate
            posteriors.append(chance[1] / (chance[1] + chance[0]))
        for truth, start in ((1, 0.8), (0, 0.2)):
            weights = [n * (p if truth else 1 - p) for p, (_, _, n) in zip(posteriors, patterns)]
            right[truth] = [(20 * start + sum(w for w, (_, cast, _) in zip(weights, patterns) if cast[i])) / (20 + sum(weights)) for i in range(len(LABELERS))]
        for kind in share:
            rows = [(p, n) for p, (own, _, n) in zip(posteriors, patterns) if own == kind]
            share[kind] = (10 + sum(p * n for p, n in rows)) / (20 + sum(n for _, n in rows))
    return posteriors


def train_classifier(patterns: Sequence[tuple[int, tuple[int, ...], int]], steps: int = 2_000, rate: float = 0.5) -> dict[str | int, float]:
    """Logistic weights of the labelers and the kinds, fitted to the posteriors by gradient descent."""
    weights: dict[str | int, float] = dict.fromkeys((*LABELERS, *range(len(BASE), len(KINDS))), 0.0)
    weights |= dict.fromkeys(LABELERS, log(16)) | dict.fromkeys(range(len(BASE), len(KINDS)), -1.5 * log(16))
    total = sum(n for _, _, n in patterns)
    posteriors = estimate_reliability(patterns)
    for _ in range(steps if total else 0):
        slopes = dict.fromkeys(weights, 0.0)
        for (kind, cast, n), target in zip(patterns, posteriors):
            names = [kind, *(name for name, vote in zip(LABELERS, cast) if vote)]
            error = target - 1 / (1 + exp(-max(min(sum(weights[name] for name in names), 30), -30)))
            for name in names:
                slopes[name] += n * error / total
        for name, slope in slopes.items():
            weights[name] += rate * slope
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts of the certain kinds, their digest, and all spans per document."""
    found = cut_lineage(find_candidates(docs))
    # kinds times vote patterns: at most 32 rows
    counted = found.select(F.inline("weak")).groupBy("rank", *LABELERS).count().orderBy("rank", *LABELERS).collect()
    weights = train_classifier([(row["rank"], tuple(row[name] for name in LABELERS), row["count"]) for row in counted])
    by_kind = F.array(*(F.lit(weights.get(i, 0.0)) for i in range(len(KINDS))))

    def score(span: Column) -> Column:
        return sum((span[name] * weights[name] for name in LABELERS), F.get(by_kind, span["rank"]))

    kept = F.transform(F.filter("weak", lambda span: score(span) > 0), lambda s: F.struct(s["start"], s["rank"], s["end"]))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")

    base = F.col("base")
    ranks = F.transform(base, lambda s: s["rank"])
    counts = ((F.size(base) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.array_sort(F.concat(base, kept))).alias("spans"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every stored document."""
    return find_personal_data(documents(spark, root))
