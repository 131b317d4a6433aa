"""Named jobs over a folder of corpus tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.bpe import decode_ids, encode_texts, ids_digest
from barforge.llm.chat import rotate_speakers
from barforge.llm.exact_copies import exact_copies
from barforge.llm.jaccard_join import similar_groups
from barforge.llm.language_model import score_texts, train_trigrams
from barforge.llm.packing import pack_documents
from barforge.llm.personal_data import find_personal_data
from barforge.llm.phrases import collocations
from barforge.llm.secret_scan import scan_secrets
from barforge.llm.spans import count_kind, span_list
from barforge.llm.topk import top_k
from barforge.llm.toxicity import ToxicityModel, toxicity, train_toxicity
from barforge.llm.wordhash import word_counts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fold number that depends on nothing but the row's key."""
    return F.crc32(F.col(key).cast("string")) % folds


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a trigram model that has not seen one document in seven."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 7) == 2
    model = train_trigrams(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word shingles."""
    return similar_groups(_table(spark, data_dir, "documents"), words=4, percent=85).drop("n_words")


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most fixed phrases of two or three words in each language of the documents."""
    return collocations(_table(spark, data_dir, "documents"))


def same_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the very same text; the one with the greatest id stays."""
    return exact_copies(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four documents in five."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = document_toxicity_model(docs, _table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity_model(docs: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Train on the documents and labels whose ``doc_id`` fulfils ``learn``."""
    return train_toxicity(docs.where(learn), labels.where(learn).select("doc_id", (F.col("toxic") == 1).alias("toxic")))


def document_secrets(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Secrets of documents. A source is an owner, and its documents in one language are a repository."""
    return scan_secrets(docs, key, repository=F.concat_ws("/", "source", "lang"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, with how many look live and how many copied."""
    found = document_secrets(_table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "mixed")
    return found.select(
        "doc_id",
        *(count_kind("secrets", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).alias("n_copied"),
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 words, apart from others of their source and from near copies.

    Near copies are what links of 80 of 100 shared five-word shingles connect,
    upper and lower case alike. Texts without a word are copies of each other.
    """
    docs = _table(spark, data_dir, "documents").where("text is not null")
    text = F.lower("text")
    # Documents without an id are known by a number of their text.
    key = F.coalesce("doc_id", F.xxhash64(text).bitwiseOR(F.lit(-(2**63))))
    rows = similar_groups(docs.select(key.alias("key"), text.alias("text"), "doc_id", "source"), key="key", keep=["doc_id", "source"])
    copies = F.max(F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(-1)).over(Window.partitionBy("key"))
    rows = rows.withColumn("copies", copies)
    return pack_documents(rows, F.col("n_words") + 1, F.col("source"), F.col("copies"))


def _packed_words() -> Column:
    """Number of words of a text and an end mark; none for a null text."""

    @F.arrow_udf("long")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array(word_counts(texts), pa.int64())

    return F.when(F.col("text").isNotNull(), words("text") + 1).otherwise(0)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents that hold no near copies any more; only texts with the same letters count as copies."""
    letters = F.regexp_replace(F.lower("text"), r"[\x20\x09-\x0D]+", " ")
    return pack_documents(docs, _packed_words(), F.col("source"), letters)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = _table(spark, data_dir, "documents").select("doc_id", encode_texts(F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by inner product of components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = top_k(vectors, vectors.where("id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation once for each of its speakers, with that speaker as the assistant."""
    return rotate_speakers(_table(spark, data_dir, "conversations"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document and of terms that give it away, and the texts without them."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(count_kind("spans", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
        count_kind("spans", "term").alias("n_terms"),
        F.col("clean").alias("sanitised"),
    )
