"""Personal data in texts, by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Looser patterns find candidates they miss: card numbers with a typing
error, phone numbers without a country code, addresses spelled out, and
credentials.  Labelers (the strict pattern, a gazetteer, the words before, the
shape) vote on every candidate.  Expectation-maximisation estimates from their
agreement how reliable each labeler is for each kind, and how likely each vote
pattern marks personal data.  A span classifier trained on these estimates, which also
sees traits that no labeler votes on, decides on the loose candidates; strict spans
always stay.

Texts are only touched by DataFrame expressions.  The estimation works on counts
of vote patterns, a table whose size does not depend on the number of texts.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
# Possessive and bounded so that long runs without a match take linear time; what
# they match is the leftmost, longest match without overlaps.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": f"(?:\\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "[0-9](?:[ -]?[0-9]){12,}+",  # runs of fewer digits are never cards
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": "(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[(\\[]at[)\\]] ?[a-z0-9-]++(?: ?(?:\\.|[(\\[]dot[)\\]]) ?[a-z0-9-]++)++",
    "card": STRICT["card"],
    "phone": "(?<![+0-9(.-])\\(?[0-9]{3}\\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "secret": "(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+",
}
TRIGGER = {"email": "@", "secret": "[A-Za-z][0-9]|[0-9][A-Za-z]"}
CONTEXT = {
    "email": "(?i)(mail|contact|write|schreib|contacto|courriel)",
    "ip": "(?i)(ip|host|server|address|login)",
    "card": "(?i)(card|visa|credit|payment|karte|carte|tarjeta)",
    "phone": "(?i)(phone|tel|call|mobile|fax|anruf|appel|llam)",
    "secret": "(?i)(token|key|secret|passw|credential|bearer|auth)[^A-Za-z]*$",
}
# Domains that hold mailboxes, reserved addresses, first digits of card issuers.
GAZETTEER = {
    "email": "(?i)(com|org|net|edu|gov|de|fr|es|uk|io)$",
    "ip": "^(?!0|127\\.|255\\.)",
    "card": "^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": "^\\(?[2-9]",
    "secret": "^(?=.*[0-9])(?=.*[A-Za-z])",
}
SHAPE = {
    "email": "^[^ ]+ ?[(\\[]",
    "card": "^(?:[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\\1[0-9]{4}\\1[0-9]{4})$",
    "phone": "^\\([0-9]{3}\\) ",
    "secret": "^(?:[0-9a-f]{16,}|[A-Z0-9]{16,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).*)$",
}
BEFORE = 24
GROUP = 256  # parts of a text whose lengths are added up as one
SPAN = "struct<start:int,end:int,body:string,before:string>"


def _totals(lengths: str) -> Column:
    """What stands before each group of ``GROUP`` parts, from the lengths of all parts."""
    last = f"least((g + 1) * {GROUP}, size({lengths})) - 1"
    group = f"aggregate(sequence(g * {GROUP}, {last}), 0, (n, i) -> n + {lengths}[i])"
    return F.expr(
        f"""aggregate(sequence(0, (size({lengths}) - 1) div {GROUP}), array(0),
              (totals, g) -> concat(totals, array(element_at(totals, -1) + {group})))"""
    )


def _spans(parts: str) -> Column:
    """Every second part of a text that was split around its matches, with its
    place in code points and the characters before it."""

    def end_of(k: str) -> str:
        own = f"aggregate(sequence({k} - {k} % {GROUP}, {k}), 0, (n, i) -> n + {parts}_n[i])"
        return f"{parts}_totals[{k} div {GROUP}] + {own}"

    return F.expr(
        f"""transform(sequence(1, size({parts}) div 2), k -> struct(
              {end_of("(2 * k - 2)")} AS start, {end_of("(2 * k - 1)")} AS end,
              {parts}[2 * k - 1] AS body, right({parts}[2 * k - 2], {BEFORE}) AS before))"""
    )


def _with_matches(texts: DataFrame, name: str, pattern: str, trigger: str) -> DataFrame:
    """Add column ``name``: all matches of ``pattern`` in ``text``."""
    marked = F.regexp_replace("text", f"({pattern})", "\x01$1\x01")
    parts, has = f"{name}_parts", F.col("text").rlike(trigger)
    return (
        texts.withColumn(parts, F.when(has, F.split(marked, "\x01")))
        .withColumn(f"{parts}_n", F.transform(parts, F.length))
        .withColumn(f"{parts}_totals", F.when(F.size(parts) > 1, _totals(f"{parts}_n")))
        .withColumn(name, F.when(F.size(parts) > 1, _spans(parts)).otherwise(F.array().cast(f"array<{SPAN}>")))
        .drop(parts, f"{parts}_n", f"{parts}_totals")
    )


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def _is_card(body: Column) -> Column:
    digits = _digits(body)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_strict(kind: str, body: Column) -> Column:
    if kind == "ip":  # a part of more than three digits may only have zeros in front
        return F.forall(F.split(body, "\\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _is_card(body)
    if kind == "phone":
        return F.length(_digits(body)).between(10, 15)
    return F.lit(True)


def _is_loose(kind: str, body: Column, before: Column) -> Column:
    if kind == "card":  # a wrong check digit speaks for some other number, unless a card is named
        return F.length(_digits(body)).between(13, 19) & ~_is_card(body) & before.rlike(CONTEXT["card"])
    if kind == "secret":
        return body.rlike("[0-9]") & body.rlike("[A-Za-z]")
    return F.lit(True)


def _votes(kind: str, span: Column, strict: bool) -> list[Column]:
    """Votes of the labelers on one candidate: 1 for, -1 against, 0 none."""
    body, before = span["body"], span["before"]
    return [
        F.lit(1 if strict else -1 if kind == "card" else 0),
        F.when(body.rlike(GAZETTEER[kind]), 1).otherwise(-1),
        F.when(before.rlike(CONTEXT[kind]), 1).otherwise(0),
        F.lit(1) if strict else F.when(body.rlike(SHAPE[kind]), 1).otherwise(-1),
    ]


def _traits(span: Column) -> list[Column]:
    """What the classifier sees beside the votes, 0 or 1 each."""
    body, before = span["body"], span["before"]
    seen = [before.rlike("[:=] ?$"), body.rlike("(.)\\1\\1\\1"), F.length(body) > 24]
    return [F.when(trait, 1).otherwise(0) for trait in seen]


def _overlaps(spans: str, span: Column) -> Column:
    """Whether ``span`` meets one of ``spans``, a column of spans in order that don't
    meet each other.  Found by bisection, as a long text can hold very many."""

    def step(below: Column, bit: Column) -> Column:
        more = below + bit
        return F.when((more <= F.size(spans)) & (F.get(F.col(spans), more - 1)["start"] < span["end"]), more).otherwise(below)

    bits = F.array(*[F.lit(1 << k) for k in reversed(range(30))])
    begun = F.aggregate(bits, F.lit(0), step)
    return F.coalesce(F.get(F.col(spans), begun - 1)["end"] > span["start"], F.lit(False))


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 40) -> dict[tuple[int, ...], float]:
    """Chance that a vote pattern marks personal data, by expectation-
    maximisation over labelers that err independently."""
    chance = {votes: min(0.9, max(0.1, 0.5 + 0.2 * sum(votes))) for votes in counts}
    for _ in range(rounds):
        weight = {True: 1.0, False: 1.0}
        says = {(j, v, truth): 0.5 for j in range(4) for v in (-1, 0, 1) for truth in (True, False)}
        for votes, n in counts.items():
            for truth, p in ((True, chance[votes]), (False, 1 - chance[votes])):
                weight[truth] += n * p
                for j, v in enumerate(votes):
                    says[j, v, truth] += n * p
        for votes in counts:
            odds = math.log(weight[True] / weight[False])
            for j, v in enumerate(votes):
                odds += math.log(says[j, v, True] / (weight[True] + 0.5)) - math.log(says[j, v, False] / (weight[False] + 0.5))
            chance[votes] = 1 / (1 + math.exp(-max(-30, min(30, odds))))
    return chance


def train_classifier(rows: list[tuple[int, ...]], chances: list[float], counts: list[int]) -> list[float]:
    """Weights of a logistic span classifier (a constant, then one per vote and trait)
    fitted to the estimated chances, each row weighted by its share."""
    seen = np.array([(1, *row) for row in rows], float)
    share, weights = np.array(counts) / sum(counts), np.r_[0, np.full(4, 0.5), np.zeros(seen.shape[1] - 5)]
    for _ in range(2000):
        off = 1 / (1 + np.exp(-seen @ weights)) - chances
        weights = weights - 0.5 * (0.002 * weights + (share * off) @ seen)
    return weights.tolist()


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``doc_id``, ``base`` (strict matches) and ``spans`` (these and what the
    classifier adds), both arrays of ``start``, ``rank``, ``end``, ``kind``, in
    code points with the end exclusive, sorted by start and then kind.  A null or
    empty text has none.
    """
    plain = F.translate(F.coalesce(F.col(text_column), F.lit("")), "\x01", "\x02")
    found = docs.select(F.col(id_column).alias("doc_id"), plain.alias("text"))
    for kind in KINDS:
        found = _with_matches(found, f"strict_{kind}", STRICT[kind], TRIGGER.get(kind, "[0-9]"))
    for kind in ("email", "phone", "secret"):
        found = _with_matches(found, f"loose_{kind}", LOOSE[kind], "(?i)[(\\[]at[)\\]]" if kind == "email" else TRIGGER.get(kind, "[0-9]"))
    found = found.withColumn("loose_card", F.col("strict_card"))

    def as_candidates(kind: str, strict: bool) -> Column:
        rank = KINDS.index(kind) if kind in KINDS else len(KINDS)

        def fits(span: Column) -> Column:
            return _is_strict(kind, span["body"]) if strict else _is_loose(kind, span["body"], span["before"])

        return F.transform(
            F.filter(f"{'strict' if strict else 'loose'}_{kind}", fits),
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
                F.array(*_votes(kind, s, strict)).alias("votes"), F.array(*_traits(s)).alias("traits"),
            ),
        )  # fmt: one struct per candidate

    candidates = staged(
        found.select(
            "doc_id",
            F.array_sort(F.concat(*[as_candidates(k, True) for k in KINDS])).alias("strict"),
            F.array_sort(F.concat(*[as_candidates(k, False) for k in LOOSE])).alias("loose"),
        ),
        "span-candidates",
    )
    patterns = (
        candidates.select(F.explode(F.concat("strict", "loose")).alias("span"))
        .groupBy("span.kind", "span.votes", "span.traits")
        .count()
        .collect()  # at most 81 vote patterns with 8 sets of traits for each of five kinds
    )
    weights = {}
    for kind in LOOSE:
        own, votes = sorted(p for p in patterns if p["kind"] == kind), Counter()
        for p in own:
            votes[tuple(p["votes"])] += p["count"]
        if own:
            chance = estimate_votes(votes)
            rows = [(*p["votes"], *p["traits"]) for p in own]
            weights[kind] = train_classifier(rows, [chance[row[:4]] for row in rows], [p["count"] for p in own])

    def is_added(span: Column) -> Column:
        likely = F.lit(False)
        for kind, (constant, *of_seen) in weights.items():
            seen = [span["votes"][k] for k in range(4)] + [span["traits"][k] for k in range(3)]
            score = sum((F.lit(w) * x for w, x in zip(of_seen, seen)), F.lit(constant))
            likely = likely | ((span["kind"] == kind) & (score > 0))
        for kind in KINDS:
            likely = likely & ~_overlaps(f"strict_{kind}", span)
        return likely

    for kind in KINDS:
        candidates = candidates.withColumn(f"strict_{kind}", F.expr(f"filter(strict, s -> s.kind = '{kind}')"))

    def bare(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(*[s[f].alias(f) for f in ("start", "rank", "end", "kind")]))

    return candidates.select(
        "doc_id",
        bare(F.col("strict")).alias("base"),
        F.array_sort(F.concat(bare(F.col("strict")), bare(F.filter("loose", is_added)))).alias("spans"),
    )
