"""Jobs that run each operator with its production settings on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from riskloom.llm.chunk_dedup import remove_repeated_chunks
from riskloom.llm.embedding_dedup import find_embedding_duplicate_groups
from riskloom.llm.language import fit_language_model, identify_languages
from riskloom.llm.main_text import extract_main_text, fit_token_weights, label_by_markup
from riskloom.llm.mixing import mix_sources
from riskloom.llm.near_duplicates import find_near_duplicate_groups
from riskloom.llm.neighbours import find_nearest_neighbours
from riskloom.llm.packing import tokenize_and_split, pack_pieces
from riskloom.llm.suffix_dedup import remove_repeated_passages
from riskloom.llm.tables import read_table, text_bytes
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.tokens import Vocabulary, with_token_counts
from riskloom.storage.files import TemporaryFolder
from riskloom.storage.scratch import get_shared_folder

# (tokenizer file, end-of-document token id)
STORAGE_VOCABULARY = ("byte_bpe_50k.json", 2)
TRAINING_VOCABULARY = ("word_bpe_49k.json", 1)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language model training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def grammar_token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids as Re-Pair grammars, read them back, and return each document's offset, length and checksum.

    If ``folder`` is not set, the files are written under the shared folder and kept until the application exits.
    """
    folder = folder or TemporaryFolder(spark, get_shared_folder(spark)).path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(spark, *STORAGE_VOCABULARY),
        folder,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def codeword_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents; return removal counts and a hash of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def chosen_path_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words_per_shingle=2
    )


def cross_polytope_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the full table for each embedding whose id is divisible by 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5)


def cutting_stock_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's checksum and position."""
    pieces_df = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(spark, *TRAINING_VOCABULARY),
    )
    return pack_pieces(
        pieces_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights trained on the pages with article markup."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, fit_token_weights(label_by_markup(pages_df))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture with temperature sampling to rebalance sources, one row per document occurrence."""
    token_counts_df = with_token_counts(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(spark, *TRAINING_VOCABULARY),
    )
    return mix_sources(token_counts_df.select("doc_id", "source", "n_tokens"))


def cap_filter_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def gear_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of chunks found in earlier documents; return the remaining text and the removed byte ranges."""
    deduped_df = remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    span_count = size("removed").cast("long").alias("n_spans")
    return deduped_df.select("doc_id", "n_removed", span_count, "removed", "text")
