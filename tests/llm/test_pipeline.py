"""The corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from acctpulse.llm.tables import read, stored

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder: str) -> dict[str, int]:
    draw = random.Random(4)
    prose = lambda n: " ".join(f"w{draw.randrange(2_000)}" for _ in range(n))
    item, copied = prose(20), prose(80)
    texts = {i: f"{prose(40)} {'vile brute scum' if i % 4 == 0 else ''} {prose(20)}" for i in range(400)}
    odd = {
        "copy": copied, "later copy": copied.upper(), "near copy": f"{copied} end", "benchmark": f"{prose(9)} {item} {prose(9)}",
        "secret": f"{prose(9)} password=hunter2hunter2 {prose(9)}", "empty": "", "null": None, "long": prose(20_000),
    }
    at = {name: 1_001 + i for i, name in enumerate(odd)}
    rows = [(i, t, "en", "a", len(t or "")) for i, t in [*texts.items(), *((at[name], t) for name, t in odd.items())]]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return at


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    folder = str(tmp_path)
    at = write_tables(spark, folder)
    docs = read(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in range(400) if i % 4}
    assert set(kept["toxicity"]) == clean | set(at.values())
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {at["later copy"], at["near copy"]}
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {at["benchmark"]}
    assert set(kept["secrets"]) == set(kept["decontamination"])
    changed = {i for i, text in kept["secrets"].items() if text != kept["decontamination"][i]}
    assert changed == {at["secret"]} and "hunter2" not in kept["secrets"][at["secret"]]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["secrets"])
