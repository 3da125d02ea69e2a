"""Find and redact personal data, with Spark's own functions only.

Generators propose spans.  The strict ones (``BASE``) follow fixed rules for mail
addresses, IP addresses, card and phone numbers, and what passes their checks always
counts.  The loose ones propose anything similar, so spans overlap.  Boosted trees
judge the loose proposals by their format and the text around them.  They learn what
the strict rules miss from strict spans in which one detail is changed, such as a phone
number without its plus.  Against these stand proposals that don't look like personal
data, and look-alikes made for the purpose amid the same text: book numbers, time codes,
opening hours, series of values, and words followed by "at" and a host.  Other proposals
that no strict span confirms may be either and teach nothing.  A threshold,
set on all examples, each judged by trees that did not learn from it, so that nearly all
it selects are changed spans, then admits further spans that only miss a detail of the rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strict generators.  Possessive repeats and the look behind keep the search linear;
#: \G lets a match begin where the last one ended.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Loose generators.
LOOSE = {
    "email": r"(?:\G|(?<![^\s@<>(),;:]))[^\s@<>(),;:]++(?:@| at | \(at\) )(?=[\p{L}\p{N}_.-]*\.\p{L}{2})[\p{L}\p{N}_-]++(?:\.++[\p{L}\p{N}_-]++)*+",
    "ip": r"(?<![0-9])[0-9]++(?:[.:][0-9]++)++",
    "card": r"[0-9](?:[ ./_-]?[0-9])++",
    "phone": r"[+(0-9][ ()./0-9-]+[0-9]",
}
KINDS = list(BASE)
IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
#: A number that begins like this is a date.
DATE = r"^(?:19|20)[0-9]{2}[ ./-][01]?[0-9][ ./-]"
#: Times of day, ranges of them and time codes.
CLOCK = r"^[0-2][0-9](?::?[0-5][0-9])+(?:[ -]+[0-2][0-9](?::?[0-5][0-9])+)*$"
#: Two or more numbers with a fraction.
VALUES = r"^[0-9]+[.][0-9]{1,2}(?: [0-9]+[.][0-9]{1,2})+$"
AROUND = 24
FEATURES = ["is_email", "is_ip", "is_card", "is_phone", "size", "digits", "letters", "others", "groups", "plus", "date", "dots",
            "letter_before", "letter_after", "digit_before", "digit_after", "sign_before", "digits_around", "signs_around",
            "book", "clock", "values", "mailbox_signs"]
SPAN = "struct<kind: string, start: long, end: long, base: boolean>"


@dataclass
class Judge:
    """Boosted trees, and the chance from which on a proposal counts; without trees none does."""

    trees: GBTClassificationModel | None
    threshold: float = 2.0


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Kind, matches and the texts before, between and after them."""
    gaps = F.split(text, pattern, -1)
    found = F.when(F.size(gaps) > 1, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return F.struct(F.lit(kind).alias("kind"), found.alias("found"), gaps.alias("gaps"))


def _spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """A row for each match: ``key, kind, start, end, found, before, after``, places in characters."""
    digit_or_at = F.col("text").rlike("[0-9@]|[ (]at[ )]")
    every = F.array(*(_matches(F.col("text"), kind, pattern) for kind, pattern in patterns.items()))
    pieces = F.transform(F.sequence(F.lit(0), F.size("m.found") - 1), lambda i: F.struct(
        i.alias("i"), F.length(F.get("m.gaps", i)).alias("gap"), F.get("m.found", i).alias("found"),
        F.right(F.get("m.gaps", i), F.lit(AROUND)).alias("before"), F.left(F.get("m.gaps", i + 1), F.lit(AROUND)).alias("after")))
    rows = (
        docs.where(digit_or_at).select("key", F.explode(every).alias("m")).where("m.found IS NOT NULL")
        .select("key", "m.kind", F.explode(pieces).alias("p")).select("key", "kind", "p.*")
        .dropDuplicates(["key", "kind", "i"])
    )
    so_far = Window.partitionBy("key", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return rows.withColumn("end", end).select(
        "key", "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found", "before", "after")


def _passes() -> Column:
    digits = F.regexp_replace("found", "[^0-9]", "")
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("found").rlike(IP))
        .when(F.col("kind") == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .otherwise(F.length(digits).between(10, 15))
    )


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``key`` tells texts apart; rows that repeat both id and text share one."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash")).alias("key"), text.alias("text"))


def _changed() -> Column:
    """A strict span as it is, and with one detail changed in each way that the loose generators allow."""
    found, digits = F.col("found"), F.regexp_replace("found", "[^0-9]", "")
    national = F.regexp_replace("found", r"^\+[0-9]{1,3}[ .-]+(?=[(0-9])|^\+", "")
    return (
        F.when(F.col("kind") == "email", F.array(found, *(F.replace(found, F.lit("@"), F.lit(at)) for at in (" at ", " (at) "))))
        .when(F.col("kind") == "ip", F.array(found, F.translate(found, ".", ":")))
        .when(F.col("kind") == "card", F.array(found, *(F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{sign}") for sign in " -./_")))
        .otherwise(F.array(found, F.ltrim(found, F.lit("+")), national, F.translate(national, " -", "..")))
    )


def _look_alikes() -> Column:
    """Texts that the loose generators propose though they are no personal data, with digits drawn by a hash."""
    drawn = F.lpad(F.pmod(F.xxhash64("key", "start", "kind"), F.lit(10**15)).cast("string"), 15, "0")
    some = lambda at, size: F.substring(drawn, at, size)
    below = lambda at, most: F.lpad((some(at, 2).cast("int") % most).cast("string"), 2, "0")
    value = lambda at: F.concat(some(at, 2), F.lit("."), some(at + 2, 1))
    hours = lambda at: F.concat(below(at, 24), below(at + 1, 60), F.lit("-"), below(at + 2, 24), below(at + 3, 60))
    words = F.split(F.lit("look Look meet open us Read available sold more visit"), " ")
    host = F.when(F.col("kind") == "email", F.regexp_replace("found", "^.*@", "")).otherwise("example.com")
    return F.array(
        F.concat(F.lit("97"), F.when(some(1, 1) < "5", "8").otherwise("9"), F.lit("-"), some(2, 1), F.lit("-"), some(3, 2), F.lit("-"), some(5, 6), F.lit("-"), some(11, 1)),
        F.concat_ws(":", below(1, 24), below(3, 60), below(5, 60), below(7, 30)),
        F.concat_ws(" ", hours(1), hours(7)),
        F.concat_ws(" ", value(1), value(4), value(7)), F.concat_ws(" ", value(1), value(4), value(7), value(10), value(13)),
        F.concat(F.get(words, some(1, 1).cast("int")), F.lit(" at "), host))


def _resembles() -> Column:
    """Whether a loose proposal has the parts or digits of its kind, so that it may miss only a detail; dates don't."""
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("found").rlike("^[0-9]+(?:[.:][0-9]+){3}$"))
        .otherwise((F.col("date") == 0) & F.col("digits").between(
            F.when(F.col("kind") == "card", 13).otherwise(9), F.when(F.col("kind") == "card", 19).otherwise(15)))
    )


def _loose(docs: DataFrame) -> DataFrame:
    """Loose spans with their features, and whether they resemble personal data."""
    size = lambda name, drop: F.length(F.regexp_replace(name, drop, "")).cast("double")
    last, first = F.right("before", F.lit(1)), F.left("after", F.lit(1))
    flag = lambda test: test.cast("double")
    values = [flag(F.col("kind") == kind) for kind in KINDS] + [
        F.least(F.length("found"), F.lit(100)).cast("double"), size("found", "[^0-9]"), size("found", r"[^\p{L}]"),
        size("found", r"[0-9\p{L}]"), size("found", "[0-9]+(?=[0-9])|[^0-9]"), flag(F.col("found").startswith("+")),
        flag(F.col("found").rlike(DATE)), size("found", "[^.]"), flag(last.rlike(r"\p{L}")), flag(first.rlike(r"\p{L}")),
        flag(last.rlike("[0-9]")), flag(first.rlike("[0-9]")), flag(last.rlike(r"[^\s\p{L}0-9]")),
        size("before", "[^0-9]") + size("after", "[^0-9]"), size("before", r"[\s\p{L}0-9]") + size("after", r"[\s\p{L}0-9]"),
        flag(F.col("found").rlike("^97[89][ -]?[0-9]")), flag(F.col("found").rlike(CLOCK)), flag(F.col("found").rlike(VALUES)),
        F.length(F.regexp_replace(F.regexp_replace("found", "(?:@| at | .at. ).*", ""), r"\p{L}", "")).cast("double"),
    ]
    loose = _spans(docs, LOOSE).select("key", "kind", "start", "end", "found", *(v.alias(name) for v, name in zip(values, FEATURES)))
    return loose.withColumn("resembles", _resembles()).drop("found")


def _proposals(docs: DataFrame) -> DataFrame:
    """Strict spans with the text in and around them, and loose ones with their features and whether a strict one touches them."""
    strict = _spans(docs, BASE).where(_passes()).withColumn("strict", F.lit(True))
    both = _loose(docs).withColumn("strict", F.lit(False)).unionByName(strict, allowMissingColumns=True)
    # Strict spans that begin before a proposal's end reach furthest at the running maximum of their ends.
    reach = F.max(F.when(F.col("strict"), F.col("end")))
    coming = F.min(F.when(F.col("strict"), F.col("start")))
    text = Window.partitionBy("key").orderBy("start")
    upto, later = text.rangeBetween(Window.unboundedPreceding, 0), text.rangeBetween(0, Window.unboundedFollowing)
    touched = F.coalesce(reach.over(upto) > F.col("start"), F.lit(False)) | F.coalesce(coming.over(later) < F.col("end"), F.lit(False))
    return both.withColumn("touched", touched).checkpoint()


def learn_judge(docs: DataFrame, precision: float = 0.99, id_column: str = "doc_id", text_column: str = "text") -> Judge:
    """Fit the trees on all examples that the documents give, and set the threshold.

    Examples are all changes of every strict span, look-alikes in its place, and other
    proposals.  For the threshold, each half of them is judged by trees that learned from
    the other, with all changes of a span on the same side.  It is the lowest at which at
    least ``precision`` of what it selects are changed spans.  If either half lacks either
    sort, no proposal will count.
    """
    return _learned(_proposals(_keyed(docs, id_column, text_column)), precision)


def _in_place_of(strict: DataFrame, texts: Column, same_kind: bool) -> DataFrame:
    """The loose proposals that these texts would be in the place of strict spans, of the same kind or of any."""
    begin = F.length("before")
    changed = strict.select("key", "kind", "start", "draw", "before", "after", F.posexplode(F.array_distinct(texts)).alias("way", "found"))
    texts = changed.select(
        F.struct("key", "start", "way", "draw", "kind", begin.alias("begin"), (begin + F.length("found")).alias("stop")).alias("key"),
        F.concat("before", "found", "after").alias("text"))
    kind = F.lit(True) if not same_kind else F.expr("kind = key.kind")
    return _loose(texts).where(kind & F.expr("start = key.begin AND end = key.stop")).withColumn("draw", F.col("key.draw"))


def _learned(proposals: DataFrame, precision: float = 0.99) -> Judge:
    drawn = proposals.withColumn("draw", F.pmod(F.xxhash64("key", "kind", "start"), F.lit(2)))
    strict = drawn.where("strict")
    # Plain digits are more often other numbers, so they teach even where they resemble personal data.
    others = drawn.where("NOT strict AND NOT touched AND (NOT resembles OR others = 0)")
    labelled = lambda rows, label: rows.select(*FEATURES, "draw", F.lit(label).alias("label"))
    rows = (labelled(_in_place_of(strict, _changed(), True), 1.0).unionByName(labelled(_in_place_of(strict, _look_alikes(), False), 0.0))
            .unionByName(labelled(others, 0.0)))
    # Examples alike in all features are one row that weighs as much as they do together.
    rows = rows.groupBy(*FEATURES, "draw", "label").agg(F.count("*").cast("double").alias("weight"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("features", "label", "draw", "weight").cache()
    if rows.groupBy("draw").agg(F.countDistinct("label").alias("labels")).where("labels = 2").count() < 2:
        rows.unpersist()
        return Judge(None)
    size = rows.count()
    # Trees look for places to part the examples in a sample, unless there are as many rows as bins squared at most.
    classifier = GBTClassifier(maxIter=10, maxDepth=4, maxBins=max(32, isqrt(size) + 1), seed=3, weightCol="weight")
    examples = rows.coalesce(1 + size // 5_000)
    halves = [examples.where(F.col("draw") == half) for half in (0, 1)]
    judged = [classifier.fit(one).transform(other) for one, other in (halves, halves[::-1])]
    chances = judged[0].unionByName(judged[1]).select(vector_to_array("probability")[1].alias("chance"), "label", "weight")
    steps = chances.groupBy(F.floor(F.col("chance") * 100).alias("step")).agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).collect()
    threshold, right, all_ = 2.0, 0.0, 0
    for step, changed, count in sorted(steps, reverse=True):
        right, all_ = right + changed, all_ + count
        if right >= precision * all_:
            threshold = step / 100
    trees = classifier.fit(examples)
    rows.unpersist()
    return Judge(trees, max(threshold, 0.5))


def find_personal_data(docs: DataFrame, judge: Judge | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``spans`` to every row: kind, start, end (exclusive, in characters) and whether a strict rule found it.

    Without a ``judge`` one is learned from these documents, as by ``learn_judge``.
    Spans are in order of start, then of kind as in ``KINDS``; strict ones of different
    kinds may overlap.  A proposal that the trees accept is added unless it overlaps a
    strict span or an accepted one that begins earlier.  Null and empty texts have none.
    A column already named ``spans`` is replaced; all others stay.
    """
    proposals = _proposals(_keyed(docs, id_column, text_column))
    judge = judge or _learned(proposals)
    spans = proposals.where("strict").select("key", "kind", "start", "end", F.lit(True).alias("base"))
    if judge.trees is not None:
        free = proposals.where("NOT strict AND NOT touched AND resembles")
        free = judge.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(free))
        free = free.withColumn("chance", vector_to_array("probability")[1]).where(F.col("chance") >= judge.threshold)
        before = Window.partitionBy("key").orderBy("start", F.desc("end"), F.desc("chance"), "kind").rowsBetween(Window.unboundedPreceding, -1)
        free = free.withColumn("reach", F.max("end").over(before)).where("reach IS NULL OR reach <= start")
        spans = spans.unionByName(free.select("key", "kind", "start", "end", F.lit(False).alias("base")))
    place = reduce(lambda rest, kind: rest.when(F.col("kind") == kind, KINDS.index(kind)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    listed = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "end", "kind", "base"))).alias("found"))
    listed = listed.select(F.col("key.id").alias("_id"), F.col("key.hash").alias("_hash"), F.transform(
        "found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("_spans"))
    hash_ = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    joined = docs.drop("spans").withColumn("_own", hash_)
    return joined.join(listed, joined[id_column].eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_hash")), "left").withColumn(
        "spans", F.coalesce("_spans", F.array().cast(f"array<{SPAN}>"))).drop("_id", "_hash", "_own", "_spans")


def redacted(text: str, spans: str = "spans") -> Column:
    """The text with every span replaced by its kind in brackets, like ``[EMAIL]``; overlapping spans by the first one's."""
    size = F.size(spans)
    start = lambda i: F.get(spans, i)["start"]
    reach = lambda i: F.coalesce(F.array_max(F.transform(F.slice(spans, 1, i), lambda s: s["end"])), F.lit(0))
    part = lambda i: F.when(start(i) >= reach(i), F.concat(
        F.substring(F.col(text), (reach(i) + 1).cast("int"), (start(i) - reach(i)).cast("int")),
        F.lit("["), F.upper(F.get(spans, i)["kind"]), F.lit("]"))).otherwise("")
    parts = F.transform(F.sequence(F.lit(0), size - 1), part)
    rest = F.substring(F.col(text), (reach(size) + 1).cast("int"), F.length(text))
    return F.when(size > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(F.col(text))
