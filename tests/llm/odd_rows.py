"""Small documents, made up for the tests, with the oddities that real tables have."""

import random
from contextlib import contextmanager

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, key string"


def documents(seed=5, n=60):
    """Random short texts plus nulls, empty and long texts, repeated rows and repeated ids."""
    rng = random.Random(seed)
    words = ["the", "The", "of", "and", "river", "Éte", "stone,", "a", "x1", "漢字", "light."]
    common = "This line of more than forty characters is found in many documents"
    rows = []
    for i in range(n):
        lines = [" ".join(rng.choices(words, k=rng.randrange(0, 12))) for _ in range(rng.randrange(1, 5))]
        if i % 3 == 0:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", " \t"]) + common.upper() + "\r" * (i % 2))
        rows.append((i, "\n".join(lines), "en", f"s{i % 4}" if i % 5 else None))
    rows += [(n, None, None, None), (n + 1, "", "en", "s0"), (n + 2, " \n\n ", "en", "s0"), rows[3], rows[3],
             (4, common, "en", "s1"), (None, common, None, "s2"), (None, "two words", None, None),
             (n + 3, "word " * 30_000, "en", "s3"), (n + 4, "y" * 50_000, "en", "s3")]
    return [(*r, None, 1, "k") for r in rows]


def frame(spark, rows=None):
    """The rows as a stored table, so that their order is fixed."""
    from filmlake.storage.scratch import store
    return store(spark.createDataFrame(documents() if rows is None else rows, SCHEMA), "odd").df


@contextmanager
def split_finely(spark):
    """Within this block, Spark cuts files into many small splits, as with more cores."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "500")
    try:
        yield
    finally:
        spark.conf.set(name, before)
