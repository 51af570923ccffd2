"""The corpus pipeline from end to end, on made-up documents."""

import random

import corpus_pipeline
from blotter.tables import table_path


def test_each_stage_takes_effect_and_clean_documents_stay(spark, workdir):
    pick = random.Random(1)

    def words(n):
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))

    item, lines = words(30), "\n".join(words(6) for _ in range(4))
    texts = {k: words(40) for k in range(300)}
    toxic = {k for k in texts if k % 5 == 0}
    texts |= {k: f"{texts[k]} snork grumbling blarg" for k in toxic}
    texts |= {1_001: f"{words(40)} {item} {words(40)}", 1_002: texts[1], 1_003: f"{lines}\n{words(40)}",
              1_004: f"{words(40)}\n{lines}"}
    for name, rows, schema in (
            ("documents", [(k, t, "aa", "s", len(t)) for k, t in texts.items()],
             "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(k, 1, int(k in toxic)) for k in range(300)], "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(table_path(workdir, name))
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(kept) - {1, 1_002} == set(texts) - toxic - {1, 1_001, 1_002}
    assert len({1, 1_002} & set(kept)) == 1
