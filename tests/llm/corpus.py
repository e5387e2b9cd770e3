"""Small synthetic corpora for testing the training-data operators."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickweave.llm.tokenizing import get_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size score label node root group block kept copies count weight start length ids "
    "tokens words pool terms source_key _row _range _salt"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, a few of which are common and most of which are rare."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = f"{int(5_000 ** rng.random())}".translate(
            str.maketrans("0123456789", "aetnosirld")
        )
        words.append(word + rng.choice([""] * 10 + [",", "."]))
    return " ".join(words)


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Build ``(doc_id, text, source)`` rows with nulls, blanks, a long text, ties and duplicates."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "word",
        "?!",
        "Ünï çödé İK\N{KELVIN SIGN} a\N{NO-BREAK SPACE} b 漢字 🙂 e\N{COMBINING ACUTE ACCENT}\0end",
        "x" * 3_000 + " <|endoftext|>  it's\n\n 12,5.",
        generate_prose(1, 60_000),
        generate_prose(2, 40),
        generate_prose(2, 40),
    ]
    rows = [
        (first_id + n, text, ["a", "é", None][n % 3]) for n, text in enumerate(texts)
    ]
    null_id_rows = [(None, generate_prose(3, 30), "a"), (None, None, None)]
    return [
        *rows,
        rows[-1],
        *null_id_rows,
        (-(2**63), "least", "a"),
        (2**63 - 1, "greatest", ""),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding all ``CONFLICTING_COLUMNS``."""
    doc_ids, texts, sources = ([(*row, "a")[n] for row in rows] for n in range(3))
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
    }
    return make_df_with_conflicting_columns(spark, columns, partitions)


def make_df_with_conflicting_columns(
    spark: SparkSession, columns: dict, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``columns`` plus any missing ``CONFLICTING_COLUMNS``, each set to its own name."""
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array([name] * n_rows, pa.string())
        for name in CONFLICTING_COLUMNS
        if name not in columns
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def read_sample_table(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    data = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*[data[name].to_pylist() for name in columns]))


def reference_token_ids(
    vocabulary: str, texts: Sequence[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def reference_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its component's minimum id by running label propagation to convergence."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
