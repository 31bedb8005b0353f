"""Named corpus queries over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecograph.llm.decontaminate import with_leaks
from ecograph.llm.line_dedup import drop_common_lines
from ecograph.llm.minhash import near_duplicates
from ecograph.llm.packing import pack_documents
from ecograph.llm.personal_data import KINDS, find_personal_data
from ecograph.llm.similar_vectors import similar_vectors
from ecograph.llm.storage import shared_folder
from ecograph.llm.token_alignment import align_tokens
from ecograph.llm.token_shards import read_token_shards, with_starts, write_token_shards
from ecograph.llm.tokens import tokenizer_path
from ecograph.llm.topk import quantize, top_k
from ecograph.llm.toxicity import fit, with_toxicity
from ecograph.llm.warc import read_warc, write_warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them other documents share and are dropped, and a digest of the rest."""
    kept = drop_common_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of each document: its place in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the record that a WARC archive holds of it, as read back from the archive."""
    archive = shared_folder(spark, "warc")
    found = read_warc(spark, write_warc(_table(spark, folder, "pages"), archive), archive).where("gap is null")

    def page(name):
        return F.substring_index(name, ":", -1).cast("long")

    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"))


def token_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: place, length and checksum of its token ids in binary shards, as read back from the shards."""
    shards = shared_folder(spark, "token-shards")
    index = write_token_shards(_table(spark, folder, "documents"), shards, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    read = read_token_shards(with_starts(index), shards, carry=("start",), with_ids=False)
    return read.select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every vector whose id is divisible by 100."""
    vectors = quantize(_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("id % 100 = 0"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of documents that share at least 80 % of their pairs of words, and whether it is kept."""
    return near_duplicates(_table(spark, folder, "documents"), words=2, similarity=0.8)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that match a benchmark item, with up to a tenth of its words changed."""
    found = with_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept from training: the CRC-32 of its id as text leaves 1 modulo 3."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, by a classifier that never saw the labels of held-out documents."""
    docs = _table(spark, folder, "documents")
    model = fit(docs, _table(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    return with_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = find_personal_data(_table(spark, folder, "documents"))
    spans = F.col("spans")

    def listed(wanted):
        return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.filter(spans, lambda s: s["kind"] != "other"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of a byte-level and of a sentencepiece tokenizer fit together."""
    return align_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                        tokenizer_path("piece_bpe_32k.model"))


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many of its label have a cosine of at least 0.93 with it, and the group that such links form."""
    return similar_vectors(_table(spark, folder, "embeddings"), threshold=0.93)
