"""Personal data: exact formats, plus candidates selected by boosted trees.

Four formats are always reported.  Wider patterns propose further spans, which
may overlap.  A candidate is confirmed if it is an address once "(at)" and
"(dot)" are undone, or a number of fitting length after a word such as "call".
Confirmed candidates are added.  Boosted trees judge the others by their shape;
they learn on the whole collection what confirmed ones look like.  For each kind a
threshold is calibrated on held-out candidates, and spans above it are added, too.

Everything runs as SQL expressions inside one row per document; the trees are
turned into CASE expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers keep long runs from costing more than one scan.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a kind to be looked for.
HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][0-9 -][0-9]", "phone": "[+][0-9]"}
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
AT, DOT = r"\x20?[(\[]at[)\]]\x20?", r"\x20?[(\[]dot[)\]]\x20?"
WIDE = {
    "address": rf"[A-Za-z0-9._%+-]{{1,64}}(?:\x20?@\x20?|{AT})[A-Za-z0-9-]{{1,63}}(?:(?:\.|{DOT})[A-Za-z0-9-]{{1,63}}){{1,8}}",
    # A full stop and a space end a number.
    "number": r"(?<![0-9])[(+]{0,2}[0-9](?:(?:\.|[\x20()+-]{0,3})[0-9]){5,}+",
}
WIDE_HINTS = {"address": r"@|[(\[]at[)\]]", "number": r"[0-9][\x20().0-9+-]{3}"}
ADDRESS = r"\A[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}\z"
# Words that announce a number, with up to two small words between them and it.
CONTEXT = {
    kind: rf"(?i)(?<![A-Za-z])(?:{words})(?![A-Za-z])[^A-Za-z]*(?:(?:number|no|me|us|is|at|on|under)(?![A-Za-z])[^A-Za-z]*){{0,2}}\z"
    for kind, words in {
        "ip": "ip|host|server|address",
        "card": "card|visa|mastercard|credit|debit",
        "phone": "phone|telephone|cellphone|mobile|cell|tel|call|text|fax|whatsapp|contact",
    }.items()
}
FEATURES = ("kind", "length", "digits", "letters", "separators", "groups", "joined")

NO_SPANS = "CAST(array() AS array<struct<start: int, end: int, match: string>>)"


def spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (code points, end exclusive) and ``match`` of each leftmost match.

    The text between the matches gives their positions.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.expr(NO_SPANS)

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        found = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"))
        more = F.when(piece["match"].isNull(), seen["found"]).otherwise(F.concat(seen["found"], F.array(found)))
        return F.struct(F.coalesce(end, start).alias("at"), more.alias("found"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda seen: seen["found"])


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def worth(place: Column) -> Column:
        digit = F.substring(F.reverse(number), place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when(place % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda seen, place: seen + worth(place))
    return total % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """The check that a match of the kind's pattern must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"\A{BYTE}(\.{BYTE}){{3}}\z")
    count = F.length(digits(match))
    return count.between(9, 15) if kind == "phone" else F.when(count.between(12, 19), passes_luhn(digits(match))).otherwise(False)


def exact_spans(text: Column) -> Column:
    """All valid spans of the four formats: ``start``, ``rank`` (the kind's place in ``KINDS``), ``end``."""
    none = F.expr("CAST(array() AS array<struct<start: int, rank: int, end: int>>)")

    def of(rank: int, kind: str) -> Column:
        good = F.filter(spans(text, PATTERNS[kind]), lambda s: valid(kind, s["match"]))
        plain = F.transform(good, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))
        return F.when(text.rlike(HINTS[kind]), plain).otherwise(none)

    return F.array_sort(F.concat(*(of(rank, kind) for rank, kind in enumerate(KINDS))))


def candidates(text: Column) -> Column:
    """Spans that the wide patterns propose: whether they are ``confirmed``, and the features that the trees see.

    The features describe the plain form, without "(at)", "(dot)" and a leading
    "+", so they do not tell whether an exact format matched.
    """

    def describe(span: Column, pattern: str) -> Column:
        match, number = span["match"], digits(span["match"])
        before = F.substring(text, F.greatest(span["start"] - 31, F.lit(1)), F.least(span["start"], F.lit(32)))
        if pattern == "address":
            plain = F.regexp_replace(F.regexp_replace(match, AT, "@"), DOT, ".")
            kind, confirmed = F.lit(0), plain.rlike(ADDRESS)
        else:
            plain = F.regexp_replace(match, r"\A[(+]+", "")
            called = before.rlike(CONTEXT["phone"]) & valid("phone", match)
            kind = F.when(valid("ip", plain), 1).when(called, 3).when(valid("card", match), 2).otherwise(3)
            confirmed = called | F.when(valid("ip", plain), before.rlike(CONTEXT["ip"])).otherwise(
                before.rlike(CONTEXT["card"]) & valid("card", match)
            )
        letters = F.length(F.regexp_replace(plain, "[^A-Za-z]", ""))
        values = {
            "kind": kind,
            "length": F.length(plain),
            "digits": F.length(number),
            "letters": letters,
            "separators": F.length(plain) - F.length(number) - letters,
            "groups": F.regexp_count(plain, F.lit("[A-Za-z0-9]+")),
            "joined": before.rlike(r"[A-Za-z0-9]\z").cast("int"),
        }
        features = (values[k].cast("double").alias(k) for k in FEATURES)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), confirmed.alias("confirmed"), *features)

    def of(pattern: str) -> Column:
        found = F.when(text.rlike(WIDE_HINTS[pattern]), spans(text, WIDE[pattern]))
        return F.transform(F.coalesce(found, F.expr(NO_SPANS)), lambda span: describe(span, pattern))

    return F.concat(*map(of, WIDE))


def tree_value(node, features: Column) -> Column:
    """A regression tree of a fitted model as a CASE expression over ``features``."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left = features[FEATURES[split.featureIndex()]] <= F.lit(float(split.threshold()))
    return F.when(left, tree_value(node.leftChild(), features)).otherwise(tree_value(node.rightChild(), features))


def shapes(docs: DataFrame) -> DataFrame:
    """All candidates in ``docs``, counted by their features, by ``label`` (1 if confirmed) and by whether they are held out.

    Far fewer shapes exist than candidates, so the table stays small.
    """
    rows = docs.select(F.explode(candidates(F.col("text"))).alias("found"))
    label, held_out = F.col("found.confirmed").cast("double").alias("label"), (F.xxhash64("found") % 4 == 0).alias("held_out")
    return rows.select("found.*", label, held_out).groupBy(*FEATURES, "label", "held_out").agg(F.count("*").cast("double").alias("number"))


def thresholds(scored: DataFrame, precision: float) -> dict[int, float]:
    """Per kind, the lowest score from which on at least ``precision`` of the held-out candidates are confirmed.

    ``scored`` has ``kind``, ``label``, ``score`` and the ``number`` of such candidates.
    """
    sums = scored.groupBy("kind", "score").agg(F.sum("number").alias("number"), F.sum(F.col("number") * F.col("label")).alias("good"))
    from_best = Window.partitionBy("kind").orderBy(F.desc("score"))
    enough = F.sum("good").over(from_best) >= precision * F.sum("number").over(from_best)
    rows = sums.select("kind", "score", enough.alias("enough")).where("enough").groupBy("kind").agg(F.min("score").alias("least"))
    return {int(row.kind): row.least for row in rows.collect()}


def learn_selection(docs: DataFrame, precision: float, trees: int = 8):
    """Fit the trees on the candidates of all documents; the scoring function and the thresholds.

    Confirmed candidates are the positive examples.  None if there are no
    candidates of both sorts.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(shapes(docs)).checkpoint()
    fit = rows.where("NOT held_out")
    if fit.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=5, weightCol="number").fit(fit)
    roots = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]

    def score(features: Column) -> Column:
        return reduce(add, (F.lit(weight) * tree_value(root, features) for weight, root in roots))

    held_out = rows.where("held_out").select("kind", "label", "number", score(F.struct(*FEATURES)).alias("score"))
    return score, thresholds(held_out, precision)


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """``doc_id`` and two sorted arrays of spans: ``exact`` and ``found``, the exact ones with those selected.

    A span has ``start``, ``rank`` (place in ``KINDS``) and ``end``.  Confirmed
    candidates are added, and those that the trees select.  The trees learn on
    the candidates of all documents; ``precision`` is the share of confirmed
    candidates that a threshold must reach.  Added spans do not
    overlap exact ones.  NULL and empty texts have no spans.
    """
    docs = docs.select("doc_id", F.when(F.col("text") != "", F.col("text")).alias("text"))
    selection = learn_selection(docs, precision)
    rows = docs.select("doc_id", exact_spans(F.col("text")).alias("exact"), candidates(F.col("text")).alias("wide"))
    score, least = selection or (None, {})

    def chosen(span: Column) -> Column:
        likely = (F.when(span["kind"] == kind, score(span) >= F.lit(value)) for kind, value in least.items())
        enough = span["confirmed"] | F.coalesce(*likely, F.lit(False))
        return enough & ~F.exists("exact", lambda e: (e["start"] < span["end"]) & (span["start"] < e["end"]))

    plain = F.transform(
        F.filter("wide", chosen), lambda s: F.struct(s["start"].alias("start"), s["kind"].cast("int").alias("rank"), s["end"].alias("end"))
    )
    return rows.select("doc_id", "exact", F.array_sort(F.array_union("exact", plain)).alias("found"))


def listed(found: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])))
