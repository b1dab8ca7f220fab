"""Personal data in texts: strict patterns, and boosted trees over the candidates that they miss.

The strict patterns read greedily and drop what fails their check, so a phone number
that is followed by a card number is lost with it. Narrower generators propose
overlapping spans in the same texts. Trees learn from the format and the neighbours
of the spans that the strict patterns settled, and select among the rest.
All of it is Spark SQL; positions count code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from digitspark.llm.boosting import Cell, boost, threshold
from digitspark.llm.graph import saved
from digitspark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Strict patterns. Possessive quantifiers and the look-behinds only spare the search hopeless
# starts; the leftmost matches are those of the plain patterns.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Generators of candidates, each a usual way of writing its kind.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{3,4}){2}(?![0-9A-Za-z])",
}

# What a text must hold for a pattern to match at all.
NEEDS = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9 -][0-9]", "phone": r"\+[0-9]|[0-9][0-9 ().-][0-9(]"}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def passes(kind: Column, found: Column) -> Column:
    """The strict patterns' checks: address parts up to 255, card digits by Luhn, 8 to 15 phone digits."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    digits = _digits(found)
    return (F.when(kind == "email", F.lit(True))
            .when(kind == "ip", found.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False))
            .otherwise(F.length(digits).between(8, 15)))


def find_all(texts: DataFrame) -> DataFrame:
    """Every match of both pattern sets: id, text hash, kind, strict, start, end, found, and the characters beside it."""
    text = F.col("text")
    searches = []
    for strict, patterns in ((True, STRICT), (False, LOOSE)):
        for kind, pattern in patterns.items():
            wanted = text.rlike(NEEDS[kind])
            searches.append(F.struct(
                F.lit(kind).alias("kind"), F.lit(strict).alias("strict"),
                F.when(wanted, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("found"),
                F.when(wanted, F.split(text, pattern, -1)).alias("between")))
    some = F.filter(F.array(*searches), lambda s: F.size(s["found"]) > 0)
    each = (texts.where(text.rlike("[0-9@]|[(\\[]at[)\\]]")).select("id", F.xxhash64("text").alias("hash"), F.explode(some).alias("s"))
            .select("id", "hash", "s.kind", "s.strict", F.posexplode(F.arrays_zip(
                F.col("s.found").alias("found"), F.transform("s.between", lambda b: F.length(b)).alias("gap"),
                F.transform("s.between", lambda b: F.right(b, F.lit(1))).alias("left"),
                F.transform(F.slice("s.between", F.lit(2), F.size("s.between")), lambda b: F.left(b, F.lit(1))).alias("right"))))
            .select("id", "hash", "kind", "strict", "pos", "col.*").where("found is not null")
            .dropDuplicates(["id", "hash", "kind", "strict", "pos"]))
    so_far = Window.partitionBy("id", "hash", "kind", "strict").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return each.withColumn("end", end.cast("long")).withColumn("start", F.col("end") - F.length("found"))


def features() -> list[Column]:
    """Format and context of a candidate, as small integers; a spelled-out address counts as written plainly."""
    flag = lambda c: c.cast("int")
    found = F.regexp_replace(F.regexp_replace("found", r" ?[(\[]at[)\]] ?", "@"), r" ?[(\[]dot[)\]] ?", ".")
    groups = F.filter(F.split(found, "[^0-9]+"), lambda g: g != "")
    return [
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int"),
        F.least(F.length(_digits(found)), F.lit(20)),
        F.least(F.size(groups), F.lit(8)),
        flag(found.startswith("+")), flag(found.contains("(")), flag(found.contains(".")), flag(found.contains("-")), flag(found.contains("@")),
        flag(F.coalesce("left", F.lit("")).rlike(r"[\p{L}\p{N}]")), flag(F.coalesce("right", F.lit("")).rlike(r"[\p{L}\p{N}]")),
    ]


def select_spans(texts: DataFrame, max_cells: int = 5_000, precision: float = 0.98) -> DataFrame:
    """(id, hash, kind, start, end, strict) of all spans: the strict ones and those the trees add.

    The trees learn from at most ``max_cells`` feature combinations, the most frequent first. A candidate is
    proposed only if it passes its kind's check. It is positive if a strict span equals it, negative if it cuts into one or stands where no strict
    pattern matched, and open if the strict pattern of its kind matched around it but failed its check. An address that is
    spelled out, as in "name (at) site (dot) org", is open too: no strict pattern could settle it, so the trees
    judge it without learning from it.
    """
    every = saved(find_all(texts).withColumn("passed", passes(F.col("kind"), F.col("found"))), "matches")
    settled = every.where("strict").select("id", "hash", F.col("kind").alias("k"), F.col("start").alias("s"), F.col("end").alias("e"), "passed")
    loose = every.where("not strict and passed").drop("strict", "passed", "pos", "gap")
    meets = (F.col("s") < F.col("end")) & (F.col("e") > F.col("start"))
    same = (F.col("k") == F.col("kind")) & (F.col("s") == F.col("start")) & (F.col("e") == F.col("end"))
    key = ["id", "hash", "kind", "start", "end", "found", "left", "right"]
    judged = (loose.join(settled, ["id", "hash"], "left").groupBy(*key).agg(
        F.coalesce(F.bool_or(F.col("passed") & same), F.lit(False)).alias("equal"),
        F.coalesce(F.bool_or(F.col("passed") & meets), F.lit(False)).alias("taken"),
        F.coalesce(F.bool_or(~F.col("passed") & meets & (F.col("k").isin("phone", "card", "ip")) & ~same), F.lit(False)).alias("open")))
    named = features()
    spelled_out = (F.col("kind") == "email") & ~F.col("found").contains("@")
    cells = (judged.where((F.col("taken") | ~F.col("open")) & ~spelled_out).withColumn("fold", F.pmod(F.col("hash"), F.lit(3)) == 0)
             .groupBy("fold", *[c.alias(f"f{k}") for k, c in enumerate(named)])
             .agg(F.count_if("equal").alias("yes"), F.count_if(~F.col("equal")).alias("no"))
             .orderBy(F.desc(F.col("yes") + F.col("no"))).limit(max_cells).collect())
    split = lambda fold: [Cell(tuple(r[1:-2]), r["yes"], r["no"]) for r in cells if r["fold"] == fold]
    trees = boost(split(False))
    least = threshold(trees, split(True), precision)
    strict = every.where("strict and passed").select("id", "hash", "kind", "start", "end", F.lit(True).alias("strict"))
    if not trees or least == float("inf"):
        return strict
    score = reduce(lambda a, b: a + b, [t.expression(named) for t in trees])
    chosen = judged.where("not taken").withColumn("score", score).where(F.col("score") >= least)
    # Of overlapping choices the first stays, the longer one of two that start together.
    order = Window.partitionBy("id", "hash").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    added = chosen.withColumn("_before", F.max("end").over(order)).where("_before is null or _before <= start")
    return strict.unionByName(added.select("id", "hash", "kind", "start", "end", F.lit(False).alias("strict")))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per row: the id, n_email, n_ip, n_card, n_phone, base_sha256 and spans ("kind:start:end", by kind and start).

    The counts and the hash cover the strict spans, ``spans`` also those the trees add. A null text has none.
    """
    texts = docs.select(F.col(id_column).alias("id"), "text")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    written = F.concat_ws(":", "kind", "start", "end")
    listed = F.sort_array(F.collect_list(F.struct(place.alias("k"), "start", "end", "strict", written.alias("span"))))
    join = lambda spans: F.array_join(F.transform(spans, lambda s: s["span"]), ",")
    base = F.filter("all", lambda s: s["strict"])
    count = lambda place: F.size(F.filter(base, lambda s: s["k"] == place)).cast("long")
    per_text = select_spans(texts).groupBy(F.col("id").alias("_id"), F.col("hash").alias("_hash")).agg(listed.alias("all")).select(
        "_id", "_hash", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS, 1)],
        join(base).alias("_base"), join(F.col("all")).alias("_spans"))
    joined = texts.select("id", F.xxhash64("text").alias("hash")).join(
        per_text, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left")
    return joined.select(
        F.col("id").alias(id_column), *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce("_base", F.lit("")), 256).alias("base_sha256"), F.coalesce("_spans", F.lit("")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
