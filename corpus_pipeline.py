"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return the ``documents`` schema. The first stage drops rows with null text, empty input produces empty output, and
extra columns are dropped. See each operator's docstring for how it handles null and duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from riskloom.llm.jobs import TRAINING_VOCABULARY, is_held_out
from riskloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from riskloom.llm.mixing import mix_sources
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import tokenize_and_split, pack_pieces
from riskloom.llm.suffix_dedup import remove_repeated_passages
from riskloom.llm.tables import read_table
from riskloom.llm.tokens import Vocabulary, with_token_counts
from riskloom.storage.files import TemporaryFolder
from riskloom.storage.scratch import scratch_scope, get_shared_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents with no letters or an ambiguous prediction.

    The model is trained on the labels in ``docs``. Without labels, only documents with no letters are dropped.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}")).select(*COLUMNS)
    identified_df = identify_languages(docs, model).where(
        (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    )
    return identified_df.withColumn("lang", col("lang_pred")).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and drop documents left blank as a result. Null text is kept."""
    deduped_df = remove_repeated_passages(docs.select(*COLUMNS), whole_characters=True)
    updated_df = deduped_df.withColumn(
        "text", when(col("text").isNotNull(), col("kept").cast("string"))
    )
    filtered_df = updated_df.where((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice appears as two rows."""
    token_counts_df = with_token_counts(
        docs.select(*COLUMNS), Vocabulary.load(spark, *TRAINING_VOCABULARY)
    )
    return mix_sources(token_counts_df).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per chunk with its token ids, checksum and sequence position."""
    chunks_df = tokenize_and_split(docs, Vocabulary.load(spark, *TRAINING_VOCABULARY))
    packed_df = pack_pieces(chunks_df).withColumn("ids_crc32", crc32("ids"))
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to the shared directory and read back by the
    next stage, and its intermediate tables are released as soon as it finishes."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = TemporaryFolder(spark, get_shared_folder(spark)).path
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}.parquet")
        docs = read_table(spark, staging_dir, name)
    return docs
