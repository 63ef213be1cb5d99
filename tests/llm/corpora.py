"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that collide with the operators' own columns.
CLASHING_COLUMNS = (
    "shard",
    "row_key",
    "row",
    "spans",
    "score",
    "of",
    "is_toxic",
    "ids",
    "start",
)


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows, with extra columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs_df = spark.createDataFrame(table).repartition(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def read_texts(data_dir, name="documents"):
    """Read the first two columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))


def random_words(rng, num_words):
    """Generate `num_words` random words, some containing non-ASCII letters."""
    syllables = [
        "ka",
        "to",
        "mi",
        "ré",
        "sun",
        "ob",
        "el",
        "ñu",
        "stra",
        "vo",
        "ix",
        "da",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def make_near_duplicate(rng, words, num_edits):
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def generate_edge_case_texts(seed=5):
    """Generate duplicates, chained near-duplicates, a shared passage, repetitive text and other edge cases."""
    rng = random.Random(seed)
    passage, base, chained = (
        random_words(rng, 60),
        random_words(rng, 150),
        random_words(rng, 120),
    )
    texts = [make_near_duplicate(rng, base, rng.randint(0, 5)) for _ in range(60)]
    texts += [chained := make_near_duplicate(rng, chained, 2) for _ in range(25)]
    texts += [
        random_words(rng, n % 23) + passage + random_words(rng, n % 7)
        for n in range(40)
    ]
    texts += [random_words(rng, rng.randint(1, 80)) for _ in range(20)]
    texts += [random_words(rng, period) * 45 for period in (1, 2, 3, 7, 40)]
    texts += [
        (long_doc := random_words(rng, 9000))
        + random_words(rng, 50)
        + long_doc[100:4000],
        long_doc[3000:],
    ]
    texts += [base[:34], base[:35], passage[:30], passage[30:]]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "ONE",
        "two  Words",
        "two words",
        "É",
        "é",
    ]
    texts += ["a" * 199, "b" * 200, "c" * 201, "\0" * 300, "x" * 50_000, "😀" * 70]
    texts += ["\n\t ".join(base), " ".join(base).upper(), "\xa0".join(base)]
    rng.shuffle(texts)
    rows = [(3 * n - 40, text) for n, text in enumerate(texts)]
    duplicate_row = (2**40, " ".join(random_words(rng, 70)))
    unique_text = " ".join(random_words(rng, 50))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, " ".join(base)),
        (None, unique_text),
        (rows[0][0], "other text"),
    ]
