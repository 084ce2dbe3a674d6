"""Personal data in documents: exact kinds, and look-alikes chosen by boosted trees.

Four kinds are found by their format and checked (octets, digits, Luhn sums).
Wider generators propose further spans, which may overlap them and each other: long
numbers, numbers in groups, spelled out addresses, hosts, and whatever follows a
telling word. Gradient-boosted trees learn from the checked spans what such data look
like and what stands before them. They don't see the marks that the checks ask for, so
that data without these can still be recognised. A threshold calibrated on other
examples chooses the proposals that are added; of overlapping ones the likelier stays.
All of it is DataFrame and ML pipeline work inside Spark's JVM.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.store import stored
from farebox.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LIKELY = "likely"        # kind of the spans that the trees add
SAMPLE = 20_000          # proposals that the trees are trained on, at most; all others calibrate the threshold
PRECISION = 0.9          # share of checked spans among the calibration examples above the threshold
LEAF = 20                # examples behind each decision of the trees, at least: they can't single out a few unchecked spans
AROUND = 16              # characters of context before a proposal

# Possessive forms of the plain expressions: the same matches, without backtracking in long texts.
EXPRESSIONS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
CUES = "tel|phone|call|fax|card|visa|account|mail|contact|address|host|ip"
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){7,18}(?![0-9A-Za-z])",
    "groups": r"(?<![0-9A-Za-z])[0-9]{2,5}(?:[\x20./-][0-9]{2,5}){2,4}(?![0-9A-Za-z])",
    "spelled": (r"[A-Za-z0-9._-]{1,40}\x20?[(\[]?(?:@|\bat\b)[)\]]?\x20?[A-Za-z0-9-]{1,40}"
                r"\x20?(?:\.|[(\[]?\bdot\b[)\]]?)\x20?[A-Za-z]{2,10}"),
    "host": r"(?<![0-9A-Za-z:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7})(?![0-9A-Za-z:])",
    "cued": rf"(?<=\b(?i:{CUES})[:=]?\x20)[+(]?[0-9A-Za-z][^\s,;]{{5,60}}",
}
FEATURES = ["digits", "grouped", "dots", "dashes", "brackets", "letters", "longest", "cue", "after_mark", *GENERATORS]
SPANS = "array<struct<start: int, end: int, found: string, before: string>>"


def _found(text: str, expression: str) -> Column:
    """All matches with their places: those follow from the lengths of the matches and of the gaps between them."""
    hits = F.regexp_extract_all(text, F.lit(expression), F.lit(0))
    gaps = F.split(text, expression, -1)
    begin = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("found"), F.right(x["gap"], F.lit(AROUND)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, begin, step, lambda done: done["spans"])


def _luhn(digits: Column) -> Column:
    """Whether the digits pass: every second one from the right doubled, cross sums added, a multiple of ten."""
    def worth(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, d * 2 - 9).otherwise(d * 2))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda n, i: n + worth(i)) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    if kind == "ip":
        return span["found"].rlike(r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)(\.0*(25[0-5]|2[0-4]\d|1?\d?\d)){3}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _features(span: str) -> dict[str, Column]:
    text, before = F.col(f"{span}.found"), F.col(f"{span}.before")
    count = lambda marks: (F.length(text) - F.length(F.regexp_replace(text, marks, ""))).cast("double")
    longest = F.array_max(F.transform(F.split(text, "[^0-9]+"), lambda x: F.length(x))).cast("double")
    return dict(zip(FEATURES, [
        F.round(count("[0-9]") / 4), text.rlike("[0-9][ .-][0-9]").cast("double"), count(r"\."), count("-"), count(r"[()\[\]]"),
        F.round(count("[A-Za-z]") / 4), longest,
        before.rlike(rf"(?i)\b({CUES})\W*$").cast("double"), before.rlike(r"""[="':]\s*$""").cast("double"),
        *((F.col(f"{span}.generator") == g).cast("double") for g in GENERATORS)]))


def _proposed(text: str) -> Column:
    """The spans of all generators, each with its generator's name."""
    def named(generator: str) -> Column:
        return F.transform(_found(text, GENERATORS[generator]), lambda s: s.withField("generator", F.lit(generator)))

    return F.concat(*map(named, GENERATORS))


def _disjoint(spans: Column) -> Column:
    """``(start, end, chance)`` in order of their starts without overlaps: the likelier of two stays, then the longer, then the first."""
    worth = lambda s: F.struct(s["chance"], s["end"] - s["start"])

    def step(kept: Column, s: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        return (F.when((F.size(kept) == 0) | (last["end"] <= s["start"]), F.concat(kept, F.array(s)))
                .when(worth(s) > worth(last), F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(s))).otherwise(kept))

    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<start: int, end: int, chance: double>>)"), step)


def _threshold(scores: DataFrame) -> float | None:
    """The least ``chance`` down to which enough of the proposals are checked spans; None if even the highest fails."""
    steps = {r["chance"]: (r["n"], r["right"]) for r in scores.groupBy("chance").agg(
        F.count("*").alias("n"), F.sum("label").alias("right")).collect()}
    threshold, n, right = None, 0, 0.0
    for p in sorted(steps, reverse=True):
        n, right = n + steps[p][0], right + steps[p][1]
        if right < PRECISION * n:
            break
        threshold = p
    return threshold


def _likely(spans: DataFrame) -> DataFrame:
    """The proposals ``(row, start, end, chance)`` that the trees take for personal data though no check confirms them."""
    inside = F.exists("known", lambda k: (k["start"] < F.col("x.end")) & (k["end"] > F.col("x.start")))
    proposed = spans.select("row", "known", F.explode("proposed").alias("x")).select(
        "row", "x.start", "x.end", F.col("x.generator").alias("generator"), inside.cast("double").alias("label"), *(c.alias(n) for n, c in _features("x").items()))
    proposed = stored(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(proposed)
                      .select("row", "start", "end", "label", "features", F.xxhash64("row", "start", "end", "generator").alias("draw")), "proposals")
    train = stored(proposed.where("draw % 2 = 0").orderBy("draw", "row", "start", "end").limit(SAMPLE), "proposal-sample")
    labels, last = train.agg(F.countDistinct("label"), F.max("draw")).first()
    if labels < 2:
        return proposed.where("false").select("row", "start", "end", F.lit(0.0).alias("chance"))
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=1, maxBins=32, minInstancesPerNode=LEAF).fit(train)
    scores = stored(model.transform(proposed).select(
        "row", "start", "end", "label", F.round(vector_to_array("probability")[1], 2).alias("chance"),
        ((F.col("draw") % 2 != 0) | (F.col("draw") > last)).alias("unseen")), "proposal-scores")
    threshold = _threshold(scores.where("unseen"))
    return scores.where((F.col("label") == 0) & (F.col("chance") >= F.lit(threshold))).select("row", "start", "end", "chance")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data: ``doc_id``, a list of spans per kind, and the ``likely`` ones.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Spans have
    ``start`` and ``end`` in code points, the end exclusive; ``likely`` ones overlap no others. There is a row per
    input row, repeated rows and rows without a doc_id included; null and empty
    texts have no spans.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    empty = F.expr(f"cast(array() as {SPANS})")
    number = F.col("text").rlike(r"[0-9@]|\bdot\b")  # every kind and every generator but "cued" needs one; words alone tell nothing
    found = {k: F.when(F.contains("text", F.lit(NEEDED[k])) & number, F.filter(_found("text", e), partial(_valid, k)))
             .otherwise(empty) for k, e in EXPRESSIONS.items()}
    spans = stored(text.select(F.monotonically_increasing_id().alias("row"), "doc_id", *(c.alias(k) for k, c in found.items()),
                               F.when(number, _proposed("text")).alias("proposed")), "spans")
    added = _likely(spans.select("row", "proposed", F.concat(*KINDS).alias("known")).where("size(proposed) > 0"))
    added = added.groupBy("row").agg(_disjoint(F.collect_set(F.struct("start", "end", "chance"))).alias(LIKELY))
    bare = lambda k: F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k)
    return spans.join(added, "row", "left").select(
        "doc_id", *map(bare, KINDS), F.coalesce(bare(LIKELY), F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias(LIKELY))


def joined(kinds: list[str]) -> Column:
    """The spans of several kinds as text, ``kind:start:end`` separated by commas."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in the table ``documents``, with a digest of the checked kinds."""
    found = find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(joined(KINDS), 256).alias("base_sha256"), joined([*KINDS, LIKELY]).alias("spans"))
