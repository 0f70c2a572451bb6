"""Corpus operators against plain statements of their results, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest

from starmart.llm import (
    block_naming,
    chosen_path,
    curriculum_mix,
    domain_score,
    order_minhash,
    quality,
    repeated_text,
    sequence_packing,
    toxicity,
)
from starmart.session import Scratch

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, name string, size int, row string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdefgilmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: NULLs, empty and long texts, repeated rows and ids, columns with clashing names."""
    long, other = prose(1, 3000), prose(2, 300)
    near = other.replace(" ", " x", 1)
    texts = [long, long.replace(" ", "\n\t", 5), other, near, other + " end", "", None, "  ", "one", "one", "two words", prose(3, 120), long[:9000] + other]
    rows = [(k, t, "en", None if k % 4 == 0 else f"s{k % 3}", len(t or ""), "n", 1, "r") for k, t in enumerate(texts)]
    rows += [rows[2], (None, other, None, None, None, None, None, None), (3, "another text with the id three", "en", "s1", 30, "n", 1, "r")]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def texts_of(df) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in df.collect()]


def test_exact_duplicates_match_sql(spark, tables_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(tables_dir, 'documents.parquet')}'")
    want = sorted(con.execute(block_naming.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, block_naming.exact_duplicates_report(spark, tables_dir).collect())) == want


def test_small_blocks_name_every_height(odd_docs):
    found = block_naming.exact_duplicates(odd_docs, block_bytes=16).collect()
    groups = Counter(r.text_sha256 for r in found)
    assert all(r.group_size == groups[r.text_sha256] for r in found)
    assert sum(r.kept for r in found) == len(groups)
    assert block_naming.drop_exact_duplicates(odd_docs).count() == len(groups)


def test_near_duplicates_match_brute_force(odd_docs):
    docs = texts_of(odd_docs)
    sets = []
    for _, text in docs:
        words = text.split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [sum(i != j and bool(a) and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = chosen_path.near_duplicates(odd_docs, block=3).collect()
    key = lambda pair: (str(pair[0]), pair[1])
    assert sorted(((r.doc_id, r.links) for r in found), key=key) == sorted(zip([d for d, _ in docs], links, strict=True), key=key)
    assert chosen_path.drop_near_duplicates(odd_docs).count() == sum(r.kept for r in found)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def hash_of(line: str) -> int:
    return int.from_bytes(hashlib.sha256(line.encode()).digest()[:7])


def test_repeated_text_matches_brute_force(spark, odd_docs):
    extra = spark.createDataFrame([(50, "a" * 1500), (51, "ab" * 450), (52, "é" * 199 + "q" * 3)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    bodies, length = [(i, t.encode()) for i, t in texts_of(docs)], 400
    seen = Counter(b[k : k + length] for _, b in bodies for k in range(len(b) - length + 1))
    want = []
    for doc_id, body in bodies:
        covered = np.zeros(len(body) + 1, bool)
        for k in range(len(body) - length + 1):
            if seen[body[k : k + length]] > 1:
                covered[k : k + length] = True
        kept = bytes(np.frombuffer(body, np.uint8)[~covered[:-1]])
        want.append((doc_id, len(body), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeated_text.remove_repeated(docs).collect()), key=str) == sorted(want, key=str)


def test_mix_gives_each_source_its_target(odd_docs):
    rows = curriculum_mix.mix(odd_docs, ["doc_id", "source"]).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
        assert r.taken <= 2 * r["size"] and all(0 <= u.position <= 1 for u in r.uses)
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_mixed_documents_stay_whole(odd_docs):
    mixed = curriculum_mix.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert set(map(tuple, mixed.collect())) <= set(map(tuple, odd_docs.collect()))
    words, longest, target = Counter(), Counter(), {}
    for r in curriculum_mix.mix(odd_docs, ["source"]).collect():
        target[r.row.source] = r.target
        longest[r.row.source] = max(longest[r.row.source], r["size"])
    for r in mixed.collect():
        words[r.source] += len((r.text or "").split())
    # only one use of each source is rounded, to the nearer side
    assert all(abs(words[s] - target[s]) <= longest[s] / 2 + 0.5 for s in target)


def test_packing_round_trip(odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.VOCABULARY))
    pieces = sequence_packing.pack(odd_docs, size=64).collect()
    want = sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, t in texts_of(odd_docs))
    assert sum(p.length for p in pieces) == want
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= -(-want // 64) + 1


def test_fingerprints_follow_edits():
    text = prose(9, 400)
    moved = text[1000:] + text[:1000]
    same = lambda a, b: np.mean([a[k : k + 4] == b[k : k + 4] for k in range(0, len(a), 4)])
    mark = order_minhash.fingerprint
    assert mark(text) == mark("".join(text))
    assert same(mark(text), mark(text.replace("a", "e", 5))) > 0.7
    quarter = len(text) // 4
    assert same(mark(text), mark(text[:-quarter] + prose(10, 400)[:quarter])) > same(mark(text), mark(prose(11, 400))) + 0.2
    assert same(mark(text), mark(moved)) < 1
    assert len(mark("")) == len(mark("ab")) == len(mark(text))


def test_lexicon_tolerates_one_error():
    lexicon = toxicity.Lexicon(("idiot", "scum"), ("lowei",))
    assert [lexicon.match(w) for w in ("idiot", "idi0t", "idiots", "idit", "scum", "skum", "loweifoo", "table", "")] == [1, 2, 2, 2, 1, 0, 1, 0, 0]


def test_stems_of_any_length_are_learned(spark):
    # made-up words: abuse that begins like ordinary words, and a short one that is abuse only as a whole word
    toxic = [(f"{prose(k, 20)} achlichch{'aeiou'[k % 5]} zab", 1) for k in range(40)]
    clean = [(f"{prose(100 + k, 20)} achlichtung achlicht zabor", 0) for k in range(200)]
    stems = toxicity.learn_stems(spark.createDataFrame(toxic + clean, "text string, label int"))
    assert stems == ("achlichc", "zab ")
    lexicon = toxicity.Lexicon((), stems)
    assert [lexicon.match(w) for w in ("achlichchor", "achlichtung", "zab", "zabor", "za")] == [1, 0, 1, 0, 0]


def test_quotation_counts_apart_from_abuse():
    matcher = toxicity.Matcher(toxicity.Lexicon(toxicity.TERMS))
    abuse = toxicity.describe("you are such an idiot and a moron really", matcher)
    quoted = toxicity.describe('she said the word "idiot" was used in the hearing', matcher)
    assert abuse[0] > 0 and abuse[2] == 0
    assert quoted[0] == 0 and quoted[2] > 0


def test_models_on_held_out_documents(spark, tables_dir):
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    graded = quality.quality_report(spark, tables_dir).join(labels, "doc_id").where("held_out").select("kept", "quality").collect()
    assert np.mean([r.kept == bool(r.quality) for r in graded]) > 0.9
    scored = toxicity.toxicity_report(spark, tables_dir).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.9
    good = domain_score.domain_report(spark, tables_dir).join(labels, "doc_id").groupBy("quality").avg("difference").collect()
    by_quality = {r[0]: r[1] for r in good}
    assert by_quality[1] < by_quality[0]


def test_the_domain_is_counted_over_all_good_documents(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'a text' AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality", "0 AS toxic")
    want = labels.where("quality = 1").where(~toxicity.held_out()).count()
    assert want > 20_000
    assert domain_score.domain_texts(docs, labels).count() == want


def test_models_without_labels_and_with_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(odd_docs, labels).count() == odd_docs.count()
    assert quality.grade_documents(odd_docs, labels.withColumnRenamed("quality", "grade")).count() == odd_docs.count()
    assert domain_score.domain_scores(odd_docs, odd_docs.limit(0)).count() == odd_docs.count()


def test_every_pipeline_stage_takes_empty_and_odd_tables(spark, odd_docs, no_docs, tables_dir):
    import corpus_pipeline

    for docs in (no_docs, odd_docs):
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, tables_dir)
            assert k == len(corpus_pipeline.STAGES) - 1 or out.columns == docs.columns
            assert (out.count() > 0) == (docs is odd_docs)


def test_a_set_takes_only_its_earlier_paths_to_a_bucket(spark):
    buckets = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2), (3, 3)], "path long, set_id long")
    sets = spark.createDataFrame([(k, 1) for k in (1, 2, 3)], "set_id long, copies long")

    def carried(frames):
        for frame in frames:
            assert all((np.asarray(p) < path).all() for p, path in zip(frame["paths"], frame["path"]))
            yield pd.DataFrame({"set_id": frame["set_id"], "near": frame["path"], "links": frame["paths"].str.len()})

    scratch = Scratch(spark)
    found = chosen_path.linked_sets(buckets, sets, carried, scratch).collect()
    scratch.clear()
    assert sorted(map(tuple, found)) == [(1, 1, 0), (1, 2, 1), (1, 3, 2), (2, 1, 0), (2, 3, 1), (3, 2, 0), (3, 3, 1)]
