"""The corpus pipeline on rows that share an id or have none (all texts are made up for the tests)."""

import random
from collections import Counter

from corpus_pipeline import STAGES, run
from retailstar.llm.bpe import Codec
from retailstar.llm.queries import rank_file
from retailstar.llm.tables import stored

rng = random.Random(7)
VOCABULARY = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]


def prose(words: int = 60) -> str:
    return " ".join(rng.choices(VOCABULARY, k=words))


def test_every_stage_on_shared_missing_ids_and_clashing_columns(spark, scratch):
    copied, twice, unnamed, alone, near, other = (prose() for _ in range(6))
    leak = prose(20)
    labelled = [(100 + i, prose() + " snark" * (i % 2)) for i in range(80)]
    rows = [(1, copied), (2, copied), (1, alone), (3, twice), (3, twice), (None, unnamed), (None, unnamed), (None, other),
            (4, near), (4, near + " more"), (None, prose() + " snark"), (None, prose() + " " + leak), (5, prose() + " snark"), (5, None)]
    # Columns with the names that stages use for their own.
    columns = "doc_id long, text string, Row_0 int, row int, `group` int, file string, `a.b` int"
    spark.createDataFrame([(*r, 7, 7, 7, "f", 7) for r in rows + labelled], columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(100 + i, i % 2) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = given = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in STAGES[:4]:
        docs = stored(stage(spark, docs, scratch), name.replace(" ", "-"))
        assert docs.columns == given.columns
    found = Counter((r.doc_id, (r.text or "").removesuffix(" more")) for r in docs.collect())
    expected = [(2, copied), (1, alone), (3, twice), (None, unnamed), (None, other), (4, near), (5, "")]
    assert found == Counter(expected + labelled[::2])

    encoded = run(spark, scratch).collect()
    codec = Codec(open(rank_file(), "rb").read())
    assert Counter((r.doc_id, codec.decode(r.ids).decode().removesuffix(" more")) for r in encoded) == found
    assert all(len(r.ids) == 4 * r.n_tokens for r in encoded)


def test_an_empty_table_passes_every_stage(spark, scratch):
    for name, columns in [("documents", "doc_id long, text string"), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert run(spark, scratch).collect() == []
