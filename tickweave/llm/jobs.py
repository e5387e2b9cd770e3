"""Batch jobs that run the corpus operators with production settings on tables in a data directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of documents, ``embeddings`` (vec_id, embedding, label) and ``pages``
(page_id, url, html). Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from tickweave.llm import (
    html_text,
    licenses,
    minhash,
    mixing,
    packing,
    quality,
    search,
    token_files,
    toxicity,
    vector_dedup,
)
from tickweave.llm.frames import labelled_sample
from tickweave.llm.page_layouts import generate_synthetic_pages
from tickweave.llm.tokenizing import get_tokenizer_path
from tickweave.plans.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
MAX_TARGET_DOCUMENTS = 20_000
QUERY_SAMPLE_INTERVAL = 50


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def mix_by_word_count(docs_df: DataFrame) -> mixing.Mix:
    """Mix sources with cyclic ``SOURCE_WEIGHTS``, using the total word count as the budget."""
    weights_df = mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs_df, weights_df, mixing.word_count(), mixing.prose_ratio()
    )


def read_quality_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ``MAX_TARGET_DOCUMENTS`` documents labelled as high quality."""
    labels_df = read(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    docs_df = read(spark, data_dir, "documents")
    return labelled_sample(docs_df, labels_df.filter("label = 1"), MAX_TARGET_DOCUMENTS)


def read_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``label``, where 1 marks a toxic document."""
    return read(spark, data_dir, "labels").select("doc_id", col("toxic").alias("label"))


def pack_for_training(docs_df: DataFrame) -> DataFrame:
    """Pack chunks into windows of up to 1024 byte-level tokens, with token ids and their CRC32."""
    chunks_df = packing.pack_documents(
        docs_df, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    leading_cols = chunks_df.columns[:3]
    trailing_cols = chunks_df.columns[3:]
    return chunks_df.select(
        *leading_cols, crc32("ids").alias("ids_crc32"), *trailing_cols
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the mix, including repeats."""
    return mix_by_word_count(read(spark, data_dir, "documents")).report()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a 25% holdout, then score every document."""
    docs_df = read(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    model = toxicity.fit_toxicity(
        docs_df, read_toxicity_labels(spark, data_dir).filter(~is_held_out)
    )
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the corpus to token files, then read back each document's metadata and checksum."""
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(
        read(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=2
    )
    exported_df = token_files.read_token_files(spark, output_dir)
    return exported_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license phrases and notices."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


# Map each node in the symmetric edge list ``links`` to the minimum id in its connected component.
_CONNECTED_COMPONENTS_SQL = """
reached(node, other) AS (
    SELECT node, node FROM links
    UNION
    SELECT links.node, reached.other FROM links JOIN reached ON links.other = reached.node),
components AS (SELECT node, min(other) AS root FROM reached GROUP BY node)"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.98),
{_CONNECTED_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON node = vec_id"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return vector_dedup.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and selection status against the quality target."""
    docs_df = read(spark, data_dir, "documents")
    return quality.resample(docs_df, read_quality_target(spark, data_dir)).report()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every HTML page."""
    model = html_text.fit_extractor(generate_synthetic_pages(spark))
    extracted_df = html_text.extract_main_text(read(spark, data_dir, "pages"), model)
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


TEXT_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT a.doc_id, concat_ws(' ', a.word, b.word) AS shingle
    FROM places a LEFT JOIN places b ON a.doc_id = b.doc_id AND a.place + 1 = b.place
    WHERE b.word IS NOT NULL OR a.place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_CONNECTED_COMPONENTS_SQL}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = documents.doc_id) AS n_shingles,
       coalesce(root, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents LEFT JOIN components ON node = doc_id"""


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of documents that share at least 80% of their word pairs."""
    bigram_config = minhash.SimilarityConfig(shingle_words=2)
    return minhash.near_duplicates(read(spark, data_dir, "documents"), bigram_config)


def similar_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 50th document."""
    docs_df = read(spark, data_dir, "documents")
    index = search.build_index(docs_df, output or new_scratch_path(spark, "index"))
    queries_df = docs_df.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return index.search(queries_df.select(col("doc_id").alias("query_id"), "text"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training windows, with a checksum."""
    return pack_for_training(read(spark, data_dir, "documents")).drop("ids")
