import random
import re

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, drop_repeated_passages
from docshift.llm import jaccard_join, line_dedup, vector_dedup
from docshift.llm.components import connected_components
from docshift.llm.jaccard_join import jaccard_components
from docshift.llm.line_dedup import remove_repeated_lines, repeated_runs
from docshift.llm.passage_dedup import remove_passages, repeated_passages
from docshift.llm.vector_dedup import near_vectors

from .conftest import LINES, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({i for link in links for i in link}, links)
    assert found == {node: low for node, low in expected.items() if node != low}


def near_copies(rng):
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(6):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 120]))]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            texts.append(" ".join(copy))
    return texts


def brute_components(texts):
    sets = []
    for text in texts:
        words = WORD.findall(text.lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return [(i, len(sets[i]), root) for i, root in sorted(smallest_reachable(range(len(sets)), links).items())]


def test_jaccard_join_equals_brute_force(spark, monkeypatch):
    texts = near_copies(random.Random(4)) + ["", " ", "one", "ONE"]
    expected = brute_components(texts)
    assert sorted(map(tuple, jaccard_components(table(spark, texts)).collect())) == expected
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 4)  # groups larger than a block
    assert sorted(map(tuple, jaccard_components(table(spark, texts)).collect())) == expected


def test_pages_of_a_template_are_not_multiplied_with_each_other(spark, monkeypatch):
    """Pages sharing 60 of 100 words chain up through min-hash keys; only the two real copies may be left to compare."""
    rng = random.Random(8)
    template = [f"t{i}" for i in range(60)]
    compared = []

    def count(dealt):
        compared.append(dealt.count())
        return dealt

    deal = jaccard_join.deal
    monkeypatch.setattr(jaccard_join, "deal", lambda members: count(deal(members)))
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 40)
    for pages in (200, 400):
        texts = [" ".join(template + [f"u{rng.random()}" for _ in range(40)]) for _ in range(pages)]
        texts.append(texts[3] + " more")
        found = jaccard_components(table(spark, texts)).where("doc_id != component_id").collect()
        assert [(r.doc_id, r.component_id) for r in found] == [(pages, 3)]
        looked_alike, left = compared[-2:]
        assert looked_alike > pages / 2 and left == 2


def test_sets_that_overlap_enough_share_a_rare_shingle():
    rng = np.random.default_rng(3)
    frequent = rng.permutation(40).astype(np.uint64)[:25]
    close = 0
    for _ in range(3000):
        a = np.unique(rng.integers(0, 40, rng.integers(1, 40)).astype(np.uint64))
        b = np.unique(np.concatenate([a[rng.random(len(a)) < 0.95], rng.integers(0, 60, 2).astype(np.uint64)]))
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
            close += 1
            assert len(np.intersect1d(jaccard_join.rarest(a, frequent, 80), jaccard_join.rarest(b, frequent, 80)))
    assert close > 500


def test_jaccard_join_of_odd_rows(spark, odd):
    found = jaccard_components(odd).collect()
    assert len(found) == odd.count()
    assert {r.component_id for r in found if r.doc_id == 5} == {4}
    assert all(r.component_id is None for r in found if r.doc_id is None)
    assert jaccard_components(table(spark, [])).count() == 0


def brute_cut_lines(texts, min_chars):
    """Texts without the lines in any run, of whatever length, that starts at an earlier line too."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        parts = text.split("\n")
        full, cut = [n for n, line in enumerate(parts) if line.strip()], set()
        for at in range(len(full)):
            runs = [tuple(parts[n].strip() for n in full[at:end]) for end in range(at + 1, len(full) + 1)]
            for run in runs:
                if run in seen and sum(map(len, run)) >= min_chars:
                    cut |= set(full[at : at + len(run)])
            seen.update(runs)
        expected[i] = ("\n".join(line for n, line in enumerate(parts) if n not in cut), len(cut))
    return expected


def test_line_runs_equal_brute_force(spark):
    rng, lines = random.Random(5), ["a", "b b", "c", "d d", " a ", ""]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14))) for _ in range(60)]
    texts += [texts[3], "\n".join("a" * 30), "\n".join(texts[5:9])]
    for least in (1, 8):
        found = remove_repeated_lines(table(spark, texts), min_chars=least).collect()
        assert {r.doc_id: (r.text, r.removed_lines) for r in found} == brute_cut_lines(texts, least)


def test_runs_are_maximal_and_judged_as_a_whole(spark):
    poem = [f"short line {i}" for i in range(21)]
    texts = ["\n".join(["if x:", "}", "}", *poem, "end"]), "\n".join(["for y:", "}", "}", "other"]), "\n".join(["start", *poem[:13], "", *poem[13:], "stop"])]
    runs = repeated_runs(table(spark, texts)).collect()
    assert [(r.doc_id, r.line, r.run_lines, r.chars, r.first.doc_id, r.first.line) for r in runs] == [(2, 1, 21, sum(map(len, poem)), 0, 3)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "start\n\nstop"}


def test_long_lines_are_cut_between_other_neighbours(spark):
    long, dense = " ".join(f"word{i}" for i in range(60)), "".join(chr(0x4E00 + i) for i in range(120))
    texts = [f"one\n{long}\ntwo", f"three\n {long}\nfour\none", long, dense, f"five\n{dense}"]
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: ("three\nfour\none", 1), 2: ("", 1), 3: (dense, 0), 4: ("five", 1)}


def test_cuts_keep_odd_rows_and_columns(spark, odd):
    shorter = remove_repeated_lines(odd)
    assert shorter.columns == [*odd.columns, "removed_lines"] and shorter.count() == odd.count()
    assert {r.text for r in shorter.where("doc_id = 5").collect()} == {""}
    cut = remove_passages(odd, repeated_passages(odd))
    assert cut.schema == odd.schema and cut.count() == odd.count()
    assert cut.where("text is null").count() == odd.where("text is null").count()
    none = table(spark, [])
    assert remove_repeated_lines(none).count() == remove_passages(none, repeated_passages(none)).count() == 0


def test_passages_are_found_inside_lines(spark):
    texts = [f"é start. {LINES[0].capitalize()} Own words end here.", f"Another text begins {LINES[1]} {LINES[0]}  Then it goes on.", "Nothing here is found in any other text at all."]
    found = repeated_passages(table(spark, texts)).collect()
    assert [(r.doc_id, r.kept_doc_id, texts[1][r.start : r.end]) for r in found] == [(1, 0, LINES[0])]
    assert texts[0][found[0].kept_start :].startswith(LINES[0].capitalize())


def test_common_sentences_stay_inside_lines(spark):
    shared = " ".join(LINES)
    texts = [f"First words of this. {LINES[0]} More follows. {shared} Last.", f"Own start here. {LINES[0]} Own end of this one.", f"It begins so. {shared} And it ends so.", LINES[1], LINES[1]]
    docs = table(spark, texts)
    cut = remove_passages(docs, repeated_passages(docs, passage_words=12))
    found = {r.doc_id: " ".join(r.text.split()) for r in cut.collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "It begins so. And it ends so.", 3: LINES[1], 4: ""}


def test_blank_documents_outlast_the_passage_stage(spark):
    docs = table(spark, ["", " \n", None, LINES[0], LINES[0]])
    left = drop_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 3]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((8, 16))
    vectors = [(c + rng.standard_normal(16) * rng.choice([0.05, 0.2])).tolist() for c in centres for _ in range(25)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if (a - b) % 2 == 0 and unit[a] @ unit[b] >= 0.93]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, float("inf")] * 8, vectors[0]]
    rows += [(900 + i, v, None if i == 6 else 0) for i, v in enumerate(bad)] + [(None, vectors[0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found) >= 0.98 * 2 * len(links)
    assert all(r.n_links == 0 and r.kept for r in found if r.vec_id is None or r.vec_id >= 900)
    root = smallest_reachable(range(len(vectors)), links)
    assert sum(r.component_id == root[r.vec_id] for r in found if r.vec_id is not None and r.vec_id < 900) >= 0.98 * len(vectors)


def test_rows_that_share_an_id_lose_only_their_own_copies(spark):
    unique = "this is another document, and it has words of its own that stand nowhere else"
    docs = table(spark, [(1, LINES[0]), (2, LINES[0]), (2, unique)])
    cut = remove_passages(docs, repeated_passages(docs))
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == [(1, LINES[0]), (2, ""), (2, unique)]


def brute_passages(texts, size):
    """Word places of later documents in runs of ``size`` words that an earlier one has."""
    seen, marked = set(), []
    for text in texts:
        words = [w.strip(".").lower() for w in text.split()]
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        marked.append({i + k for i, run in enumerate(runs) if run in seen for k in range(size)})
        seen.update(runs)
    return marked


def test_short_lines_count_with_their_neighbours_only(spark):
    rng = random.Random(8)
    sentence = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + "."
    notice = "All rights are reserved by their owners."
    shared = [sentence(5) for _ in range(4)]  # 20 words in short lines
    texts = ["\n".join([sentence(9), notice, sentence(9)]) for _ in range(6)]
    texts += ["\n".join([sentence(7), *shared, sentence(7)]) for _ in range(3)]
    found = repeated_passages(table(spark, texts), passage_words=20).collect()
    expected = brute_passages(texts, 20)
    assert {r.doc_id for r in found} == {i for i, places in enumerate(expected) if places} == {7, 8}
    for r in found:
        assert texts[r.doc_id][r.start : r.end] == "\n".join(shared)


def test_equal_vectors_are_compared_as_one(spark, monkeypatch):
    rng = np.random.default_rng(9)
    one, near = rng.standard_normal(16), rng.standard_normal(16) * 0.02
    rows = [(i, one.tolist(), 0) for i in range(3, 303)] + [(i, (one + near).tolist(), 0) for i in range(303, 403)] + [(1, one.tolist(), 1), (2, (-one).tolist(), 0)]
    compared = []
    whole = vector_dedup.map_groups
    monkeypatch.setattr(vector_dedup, "map_groups", lambda units, *more: compared.append(units.select("vec_id").distinct().count()) or whole(units, *more))
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert compared[0] <= 3
    assert found == {i: (399, 3, i == 3) for i in range(3, 403)} | {1: (0, 1, True), 2: (0, 2, True)}


def parts_after(spark, job, docs):
    """The partitions that documents end up in, by ``doc_id``, if large tables are joined."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return {r.doc_id: r.part for r in job(docs).select("doc_id", F.spark_partition_id().alias("part")).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_texts_without_repeated_lines_are_not_shuffled(spark):
    long = " ".join(f"word{i}" for i in range(60))
    docs = table(spark, [f"own line {i}" for i in range(40)] + [long, long]).coalesce(1)
    parts = parts_after(spark, remove_repeated_lines, docs)
    assert len(parts) == 42 and len({parts[i] for i in range(40)}) == 1


def test_texts_without_near_copies_are_not_shuffled(spark):
    docs = table(spark, [" ".join(f"own{i}x{k}" for k in range(20)) for i in range(40)] + [LINES[0], LINES[0]]).coalesce(1)
    parts = parts_after(spark, lambda docs: drop_near_duplicates(spark, docs, ""), docs)
    assert sorted(parts) == list(range(41)) and len({parts[i] for i in range(40)}) == 1


def test_steps_hold_only_lines_that_share_so_much(spark, monkeypatch):
    """Two documents share 32 lines and 40 others one line: these must not be carried through the steps for longer runs."""
    run, line = "\n".join(f"line {i} of a run" for i in range(32)), " ".join(f"word{i}" for i in range(30))
    texts = [run, f"start\n{run}"] + [f"{line}\nown {i}" for i in range(40)]
    steps = []
    whole = line_dedup.materialize

    def count(rows, purpose):
        written = whole(rows, purpose)
        if purpose == "steps":
            steps.append(written.count())
        return written

    monkeypatch.setattr(line_dedup, "materialize", count)
    found = repeated_runs(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.line, r.run_lines) for r in found) == [(1, 1, 32)] + [(i, 0, 1) for i in range(3, 42)]
    assert len(steps) == 6 and steps[0] == 2
