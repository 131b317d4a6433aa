"""Personal data in texts, and the terms that reveal it.

Patterns find mail addresses, IP addresses, card numbers and phone numbers. Then
the whole corpus tells which other words disclose such a value: the information
that a term gives about a value, log(p(value | term) / p(value)), is compared
with all there is to know, -log(p(value)). A term that gives nearly all of it
is as good as the value itself. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import join_stored, stored
from barforge.llm.spans import replace_spans

#: Kinds in the order in which they are listed. A pattern starts only where a run
#: of its first signs starts or the last match ended, which finds the same
#: matches without trying every sign of a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"\p{L}{3,}+"
#: Share of a value's information from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.9, 0.99
#: Different texts in which a term and a value must occur together to be judged.
LEAST_TEXTS = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the sum of digits, every second one from the right doubled, ends in 0."""
    places = F.sequence(F.lit(1), F.char_length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"))
    size = F.char_length(_digits(value))
    if kind == "card":
        return F.when(size.between(16, 19), _luhn(_digits(value))).otherwise(False)
    return size.between(8, 15) if kind == "phone" else F.lit(True)


SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def _located(text: Column, matches: Column, pattern: str, kind: str) -> Column:
    """Spans of all matches of a pattern: their places follow from the lengths of matches and of what is between."""
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + F.char_length(part["between"])
        end = first + F.char_length(part["match"])
        span = F.array(F.struct(first.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("value"))).cast(SPANS)
        return F.struct(end.alias("at"), F.concat(state["found"], span).alias("found"))

    parts = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("between"), matches.alias("match"))
    found = F.aggregate(parts, start, add, lambda s: s["found"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(SPANS))


def find_patterns(docs: DataFrame) -> DataFrame:
    """Add ``spans`` of the column ``text``, by kind and start."""
    for kind, pattern in PATTERNS.items():
        docs = docs.withColumn(f"_{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))

    def spans(kind: str) -> Column:
        return F.filter(_located(F.col("text"), F.col(f"_{kind}"), PATTERNS[kind], kind), lambda s: _valid(kind, s["value"]))

    return docs.withColumn("spans", F.concat(*map(spans, PATTERNS))).drop(*(f"_{k}" for k in PATTERNS))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def disclosing_terms(docs: DataFrame, private: DataFrame) -> DataFrame:
    """Terms that give away a value: ``term`` and the greatest ``share`` of a value's information that it has.

    ``docs`` has the ``text`` of the whole corpus; ``private`` has ``content``
    (which names a text), ``copies`` (rows with it), ``text`` and ``values``.
    """
    total = docs.count()
    values = private.select("content", "copies", F.explode("values").alias("value"))
    with_value = values.groupBy("value").agg(F.sum("copies").alias("with_value"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    with_value = stored(with_value, "private-values")
    values = values.join(with_value, "value")
    # A term that is much more frequent than the value cannot tell enough about it. What is too frequent
    # for every value goes before the joins, so that no common word fills a task.
    def most(value: Column) -> Column:
        return value * F.pow(F.lit(float(max(total, 1))) / value, 1 - GENERALISE) + 1

    limit = with_value.agg(F.max(most(F.col("with_value")))).first()[0] or 0.0
    often = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    often = often.where(F.col("with_term").between(LEAST_TEXTS, limit))
    terms = private.select("content", F.explode(_terms(F.col("text"))).alias("term")).join(often, "term")
    together = values.join(terms, "content").where(F.col("with_term") <= most(F.col("with_value")))
    judged = together.groupBy("value", "term", "with_value", "with_term").agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
    known = F.log(F.lit(float(max(total, 1))) / F.col("with_value"))
    share = 1 + F.log(F.col("both") / F.col("with_term")) / known
    judged = judged.where((F.col("texts") >= LEAST_TEXTS) & (known > 0)).withColumn("share", share).where(F.col("share") >= GENERALISE)
    return judged.groupBy("term").agg(F.max("share").alias("share"))


def _texts_with(terms: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The different texts (``content``, ``text``) that hold one of the stored ``terms``, and which (``content``, ``term``, ``share``)."""
    held = docs.select("content", F.explode(_terms(F.col("text"))).alias("term"))
    held = stored(join_stored(held, terms, ["term"]).distinct(), "terms-of-texts")
    which = stored(held.select("content").distinct(), "texts-with-terms")
    return join_stored(docs.select("content", "text"), which, ["content"]).groupBy("content").agg(F.first("text").alias("text")), held


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``spans`` by kind (``term`` last) and start, and the ``clean`` text for each row.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``value`` and for terms ``share``, the most that they tell of a value. Terms
    are found in every text, also where the value itself is missing. ``clean`` is
    the :func:`sanitised` text, NULL where nothing has to go.
    Null and empty texts have no spans. Equal texts get equal spans, whatever
    their keys; other columns are ignored.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    content = F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b"))
    source = docs.select(F.col(key).alias("key"), body.alias("text"), content.alias("content"))
    kept = F.when(F.size("spans") > 0, F.col("text"))
    found = stored(find_patterns(source).select("key", "content", "spans", kept.alias("text")), "personal-data")

    private = found.where(F.size("spans") > 0).groupBy("content").agg(F.count("*").alias("copies"), F.first("text").alias("text"), F.first("spans").alias("spans"))
    private = stored(private.withColumn("values", F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))), "private-texts")
    telling = stored(disclosing_terms(source, private), "disclosing-terms")
    texts, telling = _texts_with(telling, source)
    texts = stored(texts, "revealing-texts")

    # Places of words follow from the lengths of all words before and what is between them.
    words = texts.select(
        "content", F.posexplode(F.arrays_zip(F.split("text", WORD, -1).alias("between"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("word")))
    )
    from_start = "sum(char_length(col.between) + coalesce(char_length(col.word), 0)) over (partition by content order by pos)"
    placed = words.select("content", F.col("col.word").alias("word"), F.expr(from_start).cast("int").alias("end")).where("word is not null")
    placed = placed.join(telling, (placed["content"] == telling["content"]) & (F.lower("word") == F.col("term"))).select(
        placed["content"], F.struct((F.col("end") - F.char_length("word")).alias("start"), "end", F.lit("term").alias("kind"), F.col("word").alias("value"), "share").alias("s")
    )
    terms = placed.groupBy("content").agg(F.sort_array(F.collect_list("s")).alias("terms"))
    terms = terms.join(texts.withColumnRenamed("text", "whole"), "content")
    whole = "array<struct<start:int,end:int,kind:string,value:string,share:double>>"
    base = F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"], F.lit(None).cast("double").alias("share"))).cast(whole)
    result = found.join(terms, "content", "left")
    result = result.select("key", F.coalesce("text", "whole").alias("text"), F.concat(base, F.coalesce(F.col("terms").cast(whole), F.array().cast(whole))).alias("spans"))
    return result.select(F.col("key").alias(key), "spans", sanitised(F.col("text"), F.col("spans")).alias("clean"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with data and generalised terms replaced by their kind, and the most telling terms removed."""
    return replace_spans(
        text, F.sort_array(spans), lambda s: F.when(s["share"] >= REMOVE, "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    )
