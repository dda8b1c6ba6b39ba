"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns find what surely is personal data (the base spans).  Looser ones
propose more: addresses spelled out, phone numbers of unusual length or without a
country code.  A card number with a wrong checksum and an IP address out of range
are no proposals: the rule disproves them.  Whether a proposal counts is learned without labelled spans:

* Four labelers vote for or against every span: its pattern, a list of known words
  and endings, the characters around it, and its shape.
* Expectation-maximisation estimates how reliable each labeler is for each kind.
* A logistic regression learns the resulting probabilities from the votes and the
  span's length, and is compiled into a column expression that judges the proposals.

Everything runs in DataFrame expressions; the driver only sees counts of vote patterns.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.linear import logistic
from vigil.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Patterns by kind; possessive repeats and the look-behind keep long runs linear without changing matches.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(]?\bat\b[\])]? ?[a-z0-9-]{1,64}+ ?[\[(]?\bdot\b[\])]? ?[a-z]{2,8}\b",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: Words before a span, and endings of host names, that speak for each kind.
KNOWN_BEFORE = {"email": "mail|contact|write", "ip": r"\bip\b|address|host|server",
                "card": "card|visa|master|amex|credit|payment", "phone": r"\btel\b|phone|call|mobile|fax"}
KNOWN_ENDINGS = "com|org|net|edu|gov|info|io|de|fr|es|uk|it|eu"

DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
#: Sum of the digits from the right, every second one doubled and its own digits added.
LUHN = ("aggregate(transform(split(reverse(d), ''), (c, i) -> if(i % 2 = 0, int(c), int(c) * 2 - if(int(c) > 4, 9, 0))),"
        " 0, (a, x) -> a + x) % 10 = 0")
VALID = {
    "email": "true",
    "ip": r"forall(split(x.value, '[.]'), part -> part rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')",
    "card": f"exists(array({DIGITS}), d -> length(d) BETWEEN 14 AND 19 AND {LUHN})",
    "phone": f"length({DIGITS}) BETWEEN 10 AND 15",
}
SHAPE = {
    "email": "length(x.value) BETWEEN 6 AND 254",
    "ip": "x.value NOT LIKE '0%'",
    "card": f"length({DIGITS}) BETWEEN 15 AND 16",
    "phone": f"length({DIGITS}) BETWEEN 10 AND 13",
}
#: Kinds whose rule disproves a match; of the others, a failing match is still a proposal.
DISPROVED = ("ip", "card")
SPAN = "struct<start:int,rank:int,end:int,kind:string,base:boolean,votes:array<int>>"
LABELERS = 4


def _spans(kind: str, pattern: str, strict: bool) -> Column:
    """All matches of a pattern in ``text`` as spans with their votes.

    The parts between matches give the places, in code points.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    valid = VALID[kind] if strict else "true"
    known = f"if(x.before rlike '(?i){KNOWN_BEFORE[kind]}'".replace("\\", "\\\\") + ", 1, 0)"
    if kind == "email":
        known = f"if(x.value rlike '(?i)({KNOWN_ENDINGS})$', 1, -1)"
    votes = ", ".join([
        f"if({valid}, {int(strict)}, -1)", known,
        "if(x.before rlike '[A-Za-z0-9]$' OR x.after rlike '^[A-Za-z0-9]', -1, 1)", f"if({SHAPE[kind]}, 1, -1)"])
    span = (f"named_struct('start', x.start, 'rank', {KINDS.index(kind)}, 'end', x.start + char_length(x.value), "
            f"'kind', '{kind}', 'base', {valid if strict else 'false'}, 'votes', array({votes}))")
    matches, rests = f"regexp_extract_all(text, '{quoted}', 0)", f"split(text, '{quoted}', -1)"
    found = f"""
        transform(aggregate(
            arrays_zip({rests}, {matches}, slice({rests}, 2, 2147483647)),
            named_struct('at', 0, 'list', cast(array() AS array<struct<start:int,value:string,before:string,after:string>>)),
            (a, m) -> named_struct(
                'at', a.at + char_length(m.`0`) + coalesce(char_length(m.`1`), 0),
                'list', if(m.`1` IS NULL, a.list, concat(a.list, array(named_struct(
                    'start', a.at + char_length(m.`0`), 'value', m.`1`,
                    'before', right(m.`0`, 32), 'after', left(m.`2`, 1))))))).list,
            x -> {span})"""
    return F.when(F.expr(f"text rlike '{quoted}'"), F.expr(found)).otherwise(F.expr(f"cast(array() AS array<{SPAN}>)"))


def with_candidates(texts: DataFrame) -> DataFrame:
    """Add ``candidates``, all spans of the patterns in ``text``; loose ones give way to strict ones."""
    strict = F.concat(*(
        F.filter(_spans(kind, pattern, True), lambda x: x["base"]) if kind in DISPROVED else _spans(kind, pattern, True)
        for kind, pattern in STRICT.items()))
    loose = F.concat(*(_spans(kind, pattern, False) for kind, pattern in LOOSE.items()))
    both = texts.withColumns({"candidates": strict, "loose": loose})
    return both.withColumn("candidates", F.coalesce(F.expr("""
        concat(candidates, filter(loose, x -> NOT exists(candidates, y -> x.start < y.end AND y.start < x.end)))
        """), F.expr(f"cast(array() AS array<{SPAN}>)"))).drop("loose")


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of each vote pattern to be personal data, by expectation-maximisation.

    Votes are taken as independent given the truth; a labeler's share of each vote
    among true and false spans is what is estimated.  It starts from the majority.
    """
    truth = {v: 0.9 if sum(v) > 0 else 0.1 for v in patterns}
    for _ in range(rounds):
        odds = dict.fromkeys(patterns, 0.0)
        weight = [sum(n * (truth[v] if side else 1 - truth[v]) for v, n in patterns.items()) for side in (0, 1)]
        for k in range(LABELERS):
            share = defaultdict(lambda: [1.0, 1.0])
            for v, n in patterns.items():
                share[v[k]][0] += n * (1 - truth[v])
                share[v[k]][1] += n * truth[v]
            for v in patterns:
                no, yes = share[v[k]]
                odds[v] += math.log(yes / (weight[1] + 3)) - math.log(no / (weight[0] + 3))
        prior = math.log((weight[1] + 1) / (weight[0] + 1))
        truth = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, odds[v] + prior)))) for v in patterns}
    return truth


def train(candidates: DataFrame) -> str:
    """An SQL expression for the probability of a span ``x`` to be personal data."""
    length = F.least(F.floor((F.col("x.end") - F.col("x.start")) / 4), F.lit(9)).cast("int")
    counts = candidates.select(F.explode("candidates").alias("x")).groupBy(
        F.col("x.kind").alias("kind"), F.col("x.votes").alias("votes"), length.alias("length")).count().collect()
    patterns = {kind: defaultdict(int) for kind in KINDS}
    for r in counts:
        patterns[r["kind"]][tuple(r["votes"])] += r["count"]
    truth = {kind: reliabilities(p) for kind, p in patterns.items() if p}
    names = [[f"{r['kind']} length {r['length']}", *(f"{r['kind']} {k} {v}" for k, v in enumerate(r["votes"]))] for r in counts]
    columns = {name: k for k, name in enumerate(sorted({x for row in names for x in row}))}
    weights = logistic(
        np.repeat(np.arange(len(names)), LABELERS + 1), np.array([columns[x] for row in names for x in row], int),
        np.ones(len(names) * (LABELERS + 1)), np.array([truth[r["kind"]][tuple(r["votes"])] for r in counts], float),
        np.array([r["count"] for r in counts], float), len(columns))
    table = ", ".join(f"'{name}', {weights[k]:.6f}D" for name, k in columns.items()) or "'', 0D"
    weight = lambda name: f"coalesce(element_at(map({table}), {name}), 0D)"
    margin = " + ".join([f"{weights[-1]:.6f}D", weight("concat(x.kind, ' length ', int(least(floor((x.end - x.start) / 4), 9)))"),
                         *(weight(f"concat(x.kind, ' {k} ', x.votes[{k}])") for k in range(LABELERS))])
    return f"1 / (1 + exp(-({margin})))"


def _kept(probability: str, threshold: float) -> Column:
    return F.expr(f"array_sort(filter(candidates, x -> x.base OR {probability} >= {threshold}))")


def find(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """The id of every document and its ``spans``, by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, and ``base``
    for those of the strict patterns, which always stay.  A null text has none.
    """
    found = materialize(spark, with_candidates(documents.select(F.col(id_column), "text")).drop("text"), "personal_data")
    return found.select(id_column, _kept(train(found), threshold).alias("spans"))


def redacted(spark: SparkSession, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans become one, named for the first.  A null text stays null.
    """
    found = materialize(spark, with_candidates(documents.select("text")).drop("text").where("size(candidates) > 0"), "personal_data")
    marked = with_candidates(documents.select(F.struct("*").alias("row"), "text")).withColumn(
        "spans", _kept(train(found), threshold))
    text = F.expr("""
        if(size(spans) = 0, text, aggregate(spans, named_struct('at', 0, 'out', ''),
            (a, x) -> if(x.start < a.at, named_struct('at', greatest(a.at, x.end), 'out', a.out), named_struct(
                'at', x.end, 'out', concat(a.out, substring(text, a.at + 1, x.start - a.at), '<', x.kind, '>'))),
            a -> concat(a.out, substring(text, a.at + 1))))""")
    return marked.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))


def joined(spans: str) -> Column:
    """``kind:start:end`` of each span, with commas between."""
    return F.expr(f"concat_ws(',', transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)))")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the strict spans, and all spans."""
    found = find(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.expr(f"size(filter(spans, x -> x.base AND x.kind = '{kind}'))").cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(joined("filter(spans, x -> x.base)"), 256).alias("base_sha256"), joined("spans").alias("spans"))
