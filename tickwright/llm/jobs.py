"""Jobs that run each corpus operator on a full table in a data directory with production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from tickwright.functions.evaluation import pushdown_barrier
from tickwright.llm.chat_format import ChatTemplate, format_conversations
from tickwright.llm.decontamination import benchmark_matches
from tickwright.llm.html_extraction import extract_main_text
from tickwright.llm.jaccard_join import near_duplicate_components
from tickwright.llm.language_id import identify_language, learn_profiles
from tickwright.llm.mixing import mix_by_temperature, vocabulary_topic, word_count
from tickwright.llm.nearest_neighbours import build_index
from tickwright.llm.suffix_dedup import deduplicate_substrings
from tickwright.llm.token_shards import (
    has_token_shards,
    read_token_shards,
    write_token_shards,
)
from tickwright.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tickwright.sources.tables import read_table, get_table_location
from tickwright.storage.location import Location, create_workspace

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
# A vectored read of a local file loads all text in a row group through a single off-heap buffer,
# which each reader thread then retains.
LOW_MEMORY_READ_OPTIONS = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": str(256 << 10),
}
MIXED_BY = ("source", "lang", "topic")
KEPT_TOKENS = 0.5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language after training on all but a 25% ``held_out`` split."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", is_held_out.alias("held_out"), "text", "lang")
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_language(docs.drop("lang"), profiles).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared_lines")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training and report the result of parsing it back."""
    return transcript_report(read_table(spark, data_dir, "conversations"))


def transcript_report(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and digests of the turns and loss-mask text parsed from each transcript."""
    chats = format_conversations(turns, template)
    chats = chats.withColumn("formatted", pushdown_barrier(col("formatted")))
    parsed = chats.select(
        "conv_id",
        template.parse(col("formatted")).alias("turns"),
        template.masked_text(col("formatted"), col("loss_spans")).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. URLs that match no rule are allowed."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 100 == 0), k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated substrings of at least 400 bytes and report removals per document."""
    path = get_table_location(spark, data_dir, "documents").path
    return deduplicate_substrings(
        spark.read.options(**LOW_MEMORY_READ_OPTIONS).parquet(path), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that share a 10-word n-gram with each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_matches(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        size("hits").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
        "longest_match",
        "longest_match_at",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents sampled for a mixture that rebalances sources, languages and topics."""
    sampled = balanced_sample(read_table(spark, data_dir, "documents"))
    return sampled.select("doc_id", *MIXED_BY, "n_tokens", "probability")


def balanced_sample(docs: DataFrame) -> DataFrame:
    """Sample half the corpus by word count, weighting each stratum by the square root of its size.

    Each sampled row is returned as the ``document`` struct, along with its id, stratum columns,
    word count and sampling probability.
    """
    annotated = docs.select(
        struct("*").alias("document"),
        "doc_id",
        "source",
        "lang",
        vocabulary_topic(col("text")).alias("topic"),
        word_count(col("text")).alias("n_tokens"),
    )
    return mix_by_temperature(annotated, MIXED_BY, KEPT_TOKENS)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of token ids, then read them back and report the contents."""
    return token_file_report(read_table(spark, data_dir, "documents"))


def token_file_report(
    docs: DataFrame, tokenizer_dir: str | None = None, folder: Location | None = None
) -> DataFrame:
    """Write token shards unless they already exist, then read back each document's token ids.

    ``folder`` defaults to a new workspace in the shared directory, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or create_workspace(docs.sparkSession, "tokens")
    if not has_token_shards(folder):
        tokenizer_path = Path(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
        )
        write_token_shards(docs, folder, tokenizer_path, END_OF_DOCUMENT)
    return read_token_shards(folder).withColumn("ids_crc32", crc32("ids")).drop("ids")


JOBS = (
    document_languages,
    page_texts,
    chat_transcripts,
    url_verdicts,
    token_files,
    embedding_neighbours,
    similar_documents,
    repeated_passages,
    benchmark_contamination,
    source_mixture,
)
