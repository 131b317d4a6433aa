"""Secrets in texts, judged by who else has them.

A scan finds assignments, access keys, hexadecimal strings and other long mixed
strings. Each value is hashed, and all rows of the corpus tell how many
different repositories and owners have it: a value that many owners share was
copied from an example, one that belongs to a single owner looks live.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import stored

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
MIXED = re.compile(r"[A-Za-z0-9+/_-]{24,}")
#: A text without any of these, in lower case, holds no assignment.
ASSIGNED = ("pass", "secret", "token", "api")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "mixed")
#: From this many owners on, a value counts as a copied example.
COPIED_OWNERS = 3


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Start, end, place in ``KINDS`` and secret part of every candidate, by start and kind.

    Matches of a kind do not overlap. ``mixed`` strings hold upper case, lower
    case and digits and lie outside all other candidates.
    """
    out = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED):
        out += [(m.start(), m.end(), 0, m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        out += [(m.start(), m.end(), 1, m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    if LONG_HEX.search(text):
        out += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text) if len(m[0]) >= 24]
    known = sorted(out)
    for m in MIXED.finditer(text):
        value = m[0]
        if any(c.isdigit() for c in value) and value.lower() != value != value.upper():
            if not any(a < m.end() and m.start() < b for a, b, *_ in known):
                out.append((m.start(), m.end(), 3, value))
    return sorted(out, key=lambda x: (x[0], x[2]))


def scan_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", owner: Column | str = "source", repository: Column | str = "source"
) -> DataFrame:
    """The key and ``secrets`` for each row: an array by start, empty where nothing is found.

    Each secret has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``value_sha256``, ``owners`` and ``repositories`` (how many different ones
    have the value anywhere in ``docs``) and ``live`` (fewer than
    ``COPIED_OWNERS`` owners). Null texts hold nothing; a null owner or
    repository counts as one of its own; repeated rows change no count.
    """
    owner, repository = (F.col(c) if isinstance(c, str) else c for c in (owner, repository))
    source = docs.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository")
    )
    kind = source.schema["key"].dataType.simpleString()

    def scan(batches):
        for b in batches:
            found = []
            for text in b.column("text"):
                spans = find_secrets(text.as_py() or "")
                found.append([(a, z, KINDS[k], hashlib.sha256(v.encode()).hexdigest()) for a, z, k, v in spans])
            spans = pa.array([[dict(zip(("start", "end", "kind", "value_sha256"), s)) for s in f] for f in found], SPANS)
            yield pa.RecordBatch.from_arrays([b.column("key"), b.column("owner"), b.column("repository"), spans], names=["key", "owner", "repository", "found"])

    spans = "array<struct<start:int,end:int,kind:string,value_sha256:string>>"
    # Rows get numbers, as keys may repeat; they hold once the scan is stored.
    numbered = stored(
        source.mapInArrow(scan, f"key {kind}, owner string, repository string, found {spans}").withColumn("row", F.monotonically_increasing_id()), "secrets"
    )
    values = numbered.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("s"))
    # One row for each value, owner and repository first, so that a value found everywhere is small when it is counted.
    holders = values.select("s.value_sha256", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    counts = (
        holders.groupBy("value_sha256", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("value_sha256")
        .agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    judged = values.select("row", "s.*").join(counts, "value_sha256")
    fields = F.struct("start", "end", "kind", "value_sha256", "owners", "repositories", (F.col("owners") < COPIED_OWNERS).alias("live"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), fields.alias("secret")))).alias("secrets"))
    per_row = per_row.select("row", F.col("secrets.secret").alias("secrets"))
    result = numbered.select("row", "key").join(per_row, "row", "left")
    empty = F.array().cast(per_row.schema["secrets"].dataType)
    return result.select(F.col("key").alias(key), F.coalesce("secrets", empty).alias("secrets"))


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value_sha256", pa.string())]))

