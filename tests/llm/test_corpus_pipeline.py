import os
import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    item, copied = prose(40), prose(80)
    texts = {1: prose(90), 2: copied, 3: copied, 4: f"{prose(30)} {item} {prose(30)}", 5: "too short", 6: None,
             7: prose(60) + " password = hunter2hunter2 " + prose(20)}  # made up for the test
    rows = [(i, text, "en", "a", len(text or "")) for i, text in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(kept) == [1, 2, 7]
    assert kept[1].text == texts[1] and kept[1].token_ids[-1] == 2
    assert "hunter2" not in kept[7].text and kept[7].n_chars == len(kept[7].text)
