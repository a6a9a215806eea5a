"""Vector groups against all pairs, preference formatting, and the pipeline on a small folder."""

import random

import numpy as np

import corpus_pipeline
from idlescope.llm.lattice_neighbours import cells, near_vectors, nearest_lattice_point
from idlescope.llm.preferences import format_preferences
from idlescope.session import new_work_dir


def test_lattice_points_belong_to_the_lattice_and_are_nearest():
    x = np.random.default_rng(0).normal(size=(2000, 8)) * 2
    point = nearest_lattice_point(x)
    assert np.all((2 * point) % 2 == (2 * point[:, :1]) % 2) and np.all(point.sum(axis=1) % 2 == 0)
    assert np.sqrt(((x - point) ** 2).sum(axis=1)).max() <= 1 + 1e-9  # how far a point can lie from the lattice


def test_cells_of_pairs_at_the_threshold_meet_at_every_length():
    random = np.random.default_rng(2)
    for length in (8, 16, 32, 64, 256):
        a, b = random.normal(size=(2, 1000, length))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = 0.9 * a + np.sqrt(1 - 0.9 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        of_a, of_b = (cells(x, 24, 2, near_vectors.__defaults__[3]) for x in (a, b))
        met = (of_a[..., :1] == of_b).any(axis=(1, 2)) | (of_b[..., :1] == of_a).any(axis=(1, 2))
        assert met.mean() > 0.95, length


def test_near_vectors_match_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 16))
    vectors = [(centres[i % 20] + random.normal(size=16) * 0.1).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0], vectors[0], [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    usable = [(i, np.array(v)) for i, v in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.stack([v / np.linalg.norm(v) for _, v in usable])
    near = unit @ unit.T >= 0.9
    assert [found[i]["n_links"] for i, _ in usable] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i]["component_id"] == min(usable[j][0] for j in np.flatnonzero(near[k])) for k, (i, _) in enumerate(usable) if i < 20)
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in (300, 301, 302, 303, 304, 307))


def test_near_vectors_with_null_and_repeated_ids(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    rows = [(None if i % 7 == 0 or i % 12 == 3 else i // 2 * 2, (centres[i % 12] + random.normal(size=16) * 0.1).tolist()) for i in range(120)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    expected = []
    for i, (vec_id, _) in enumerate(rows):
        smallest = min((rows[j][0] for j in np.flatnonzero(reach[i]) if rows[j][0] is not None), default=None)
        expected.append((vec_id, int(near[i].sum()) - 1, smallest, vec_id == smallest))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found)


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns, given out of order.
    chosen = [(1, "assistant", "Yes."), (0, "user", "Is it?"), (2, "user", "Sure?"), (3, "assistant", "Sure.")]
    rejected = [(0, "user", "Is it?"), (1, "assistant", "Yes."), (2, "user", "Sure?"), (3, "assistant", None)]
    pairs = spark.createDataFrame([(1, chosen, rejected), (2, chosen, chosen), (3, chosen, None), (4, None, None)],
                                  "pair_id long, chosen array<struct<turn: long, role: string, text: string>>, rejected array<struct<turn: long, role: string, text: string>>")
    found = {r["pair_id"]: r for r in format_preferences(pairs).collect()}
    assert [found[i]["prompt_turns"] for i in (1, 2, 3, 4)] == [3, 4, 0, 0]
    assert found[1]["prompt"].count("<|end|>") == 3 and "Sure." in found[1]["chosen"] and found[2]["chosen"] == found[2]["rejected"] == ""
    assert [s["text"] for s in found[1]["chosen_segments"] if s["trained"]] == ["Sure.\n<|end|>\n"]
    assert "".join(s["text"] for s in found[3]["chosen_segments"]) == found[3]["chosen"] and found[4]["prompt"] == ""


def test_pipeline_applies_every_stage(spark, sf0001):
    folder = new_work_dir(spark, "corpus-test")
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = documents.columns, documents.count()
        stage(spark, documents, sf0001).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
        if number < 3:
            assert documents.columns == before[0] and 0 < documents.count() <= before[1]
            assert documents.select("doc_id").distinct().count() == documents.count()
    assert documents.count() > 0 and "sequence_id" in documents.columns


def test_pipeline_keeps_clean_documents_whose_ids_are_null_or_repeat(spark, tmp_path):
    chooser = random.Random(4)

    def sentence(n):
        return " ".join("".join(chooser.choices("abcdefghijklmnop", k=6)) for _ in range(n))

    # Made-up documents: an invented insult marks the toxic ones, and two clean ones share a passage.
    shared = sentence(12)
    learned = [(i, sentence(30) + (" grumblok" if i % 3 == 0 else ""), f"s{i}") for i in range(10, 310)]
    clean = [(i, sentence(30), f"c{n}") for n, i in enumerate([None, None, None, 7, 7, 7])]
    clean += [(None, f"{sentence(30)} {shared} {sentence(30)}", f"p{n}") for n in range(2)]
    toxic = [(i, sentence(30) + " grumblok", "toxic") for i in (None, 7)]
    copies = [(None, clean[0][1], "copy"), (7, clean[3][1], "copy")]
    schema = "doc_id long, text string, source string"
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _, _ in learned], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    documents = spark.createDataFrame(learned + clean + toxic + copies, schema)
    for _, stage in corpus_pipeline.STAGES[:3]:
        documents = stage(spark, documents, str(tmp_path)).checkpoint()
    left = [(r["doc_id"], r["text"], r["source"]) for r in documents.where("doc_id is null or doc_id = 7").collect()]
    texts = {text: (i, source) for i, text, source in left}
    assert len(left) == len(clean) and not any("grumblok" in text for text in texts)
    assert all(texts[text][0] == i and texts[text][1] in (source, "copy") for i, text, source in clean[:6])
    assert sum(shared in text for text in texts) == 1


def test_cuts_remove_split_characters_and_no_others(spark):
    passage = "A passage of well over fifty bytes that both of these documents hold. "
    # Made-up texts with replacement characters; é and è share their first byte, é and ĩ their last.
    texts = [f"One é{passage}é", f"Two \ufffd ĩ{passage}è \ufffd."]
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, documents, "").collect()}
    assert found == {0: (texts[0], len(texts[0])), 1: ("Two \ufffd  \ufffd.", 9)}
