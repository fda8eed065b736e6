"""The operators of this subpackage over a folder of tables.

Each function takes the session and the folder and reads whole tables.
Vocabulary files are looked for in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.llm import (
    conversation_trie,
    language_id,
    near_vectors,
    packing,
    personal_data,
    ranked_search,
    repeated_bytes,
    repeated_passages,
    secret_scan,
    shingle_join,
    top_products,
    training_order,
    trie_bpe,
)
from weatherlens.session import scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = repeated_passages.drop_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by four fifths or more."""
    return shingle_join.near_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.98 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return top_products.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    net = language_id.fit(docs.where(~held_out).withColumnRenamed("doc_id", "id"))
    found = language_id.identify(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_order_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as shuffled token sequences in shard files; one row for each sequence."""
    folder = scratch_dir(spark, "shards")
    return training_order.write_training_order(
        _table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"), folder, key=20240131)


def word_tokens_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document's word-end BPE ids and of the text decoded from them."""
    return trie_bpe.round_trip_digests(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def _number_of(field: str, kind: int) -> Column:
    """How many spans found have the number ``kind`` in ``field``."""
    return F.size(F.filter("found", lambda span: span[field] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets of each document."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    count = [_number_of("number", k).alias(f"n_{r.kind}") for k, r in enumerate(secret_scan.BASE_RULES)]
    base = F.filter("found", lambda s: s["number"] < len(secret_scan.BASE_RULES))
    return found.select("doc_id", *count, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, card and phone numbers and other personal data of each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    kinds, fixed = F.array(*map(F.lit, personal_data.KINDS)), len(personal_data.KINDS) - 1

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    count = [_number_of("kind", k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS[:fixed])]
    base = F.filter("found", lambda s: s["kind"] < fixed)
    return found.select("doc_id", *count, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def shared_conversation_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each of which begins like the first of its group."""
    turns = conversation_trie.numbered_turns(_table(spark, tables_dir, "conversations"))
    return conversation_trie.conversation_trie(conversation_trie.with_shared_beginnings(turns))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item's words best."""
    found = ranked_search.ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_bytes.drop_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
