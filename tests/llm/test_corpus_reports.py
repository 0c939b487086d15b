"""The corpus operators against plain statements of their results, on small tables with odd rows.

All texts are made up for the tests, credentials and personal data included.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import (
    components,
    decontamination,
    identifiers,
    language,
    packing,
    quality,
    secrets,
    simhash,
    substrings,
    topk,
)
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, score string, fingerprint int, hits int, secrets int"


def odd_texts() -> list[str | None]:
    chance = random.Random(5)
    syllables = ["ka", "lo", "mir", "te", "sun", "É", "ñe", "ro"]

    def words(n: int) -> str:
        return " ".join("".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(n))

    shared, letter = words(30), words(80)
    return [
        None,
        "",
        " \n\t ",
        "one",
        "x" * 5000,
        letter,
        letter,
        letter.replace(" ", "  ", 1),
        letter + " more",
        f"{words(40)}\n{shared}\n{words(20)}",
        f"{words(10)} {shared} {words(9)}",
        shared[:49],
        shared[3:60],
        words(3000),
        "mail me@host.example.org, a@b.c_x@y.d 10.0.0.256 10.1.2.3.4 +1 (555) 010-0199 4111 1111 1111 1111.",
        "Token= 'abcDEF123456' password=short AKIA" + "Z" * 12 + " " + "0af" * 12 + " api_key: a.b-c_d/e+f=",
        "ſecret=abcdefghijk Kelvin toKen=abcdefghijk",
        "a <|endoftext|> b",
        "<|endoftext|><|endoftext|>\n <|endoftext| >",
    ]


@pytest.fixture(scope="module")
def rows():
    texts = odd_texts()
    return [(3 * k % len(texts), text) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def source(spark, rows, tmp_path_factory):
    """A table folder with the odd documents, in columns named like results too."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "xx", "s", 1, 2, 3) for i, t in rows], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "Lo, mir te! sun"), (2, None), (2, "one"), (10, rows[9][1].split("\n")[1]), (3, "...")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, items


def collected(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_near_duplicates(spark, source, rows):
    want = brute.components([(i, brute.simhash(t)) for i, t in rows])
    got = simhash.near_duplicate_report(spark, source[0])
    assert collected(got) == sorted([(i, format(p, "016x"), c) for i, p, c in want], key=str)


def test_passages_around_a_common_phrase(spark):
    """The phrase is shorter than a passage; only what repeats around it counts, and no task gets all of it."""
    chance = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz "

    def filler(n: int) -> str:
        return "".join(chance.choices(letters, k=n))

    phrase, ends = "as was said in the report before, ", [filler(12) for _ in range(4)]
    texts = [f"{filler(40)}{chance.choice(ends)}{phrase}{chance.choice(ends)}{filler(40)}" for _ in range(120)]
    rows = [(k, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {r.doc_id: r.repeats for r in substrings.repeated_spans(docs).collect()}
    assert sum(map(len, want.values())) > 60
    for k, text in rows:
        covered = set()
        for start in range(len(text) - 49):
            if any(text[start : start + 50] in earlier for earlier in texts[:k]):
                covered.update(range(start, start + 50))
        assert covered == {at for span in want[k] for at in range(span.start, span.end)}
    split = {r.doc_id: r.repeats for r in substrings.repeated_spans(docs, crowd=20).collect()}
    assert split == want

    known = [[] for _ in texts]
    anchors = substrings.anchors([x.encode() for x in texts], 50, known)[1]
    common = [int(x) - (1 << 64) * (int(x) >> 63) for x in set(anchors.tolist()) if (anchors == x).sum() > 20]
    batch = spark.createDataFrame([(t, [], common, common) for t in texts], "text string, lines array<long>, cores array<long>, crowded array<long>")
    keys = np.concatenate([x[1] for x in substrings.marked_passages(batch.toArrow().to_batches()[0], 50)])
    assert common and np.unique(keys, return_counts=True)[1].max() < 20


def test_repeated_passages(spark, source, rows):
    assert collected(substrings.repeated_passage_report(spark, source[0])) == sorted(brute.repeats(rows), key=str)


def test_contamination(spark, source, rows):
    got = decontamination.contamination_report(spark, source[0]).drop("contaminated")
    assert collected(got) == sorted(brute.contamination(rows, source[1]), key=str)


def test_contamination_in_blocks(spark, source):
    docs = spark.read.parquet(f"{source[0]}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{source[0]}/benchmark.parquet")
    whole, parts = (decontamination.find_contamination(docs, items, block_bytes=n) for n in (1 << 20, 4))
    assert collected(whole) == collected(parts)


@pytest.mark.parametrize(
    "report,forms",
    [(identifiers.identifier_report, brute.IDENTIFIERS), (secrets.secret_report, brute.SECRETS)],
    ids=["identifiers", "secrets"],
)
def test_spans_of_fixed_form(spark, source, rows, report, forms):
    got = report(spark, source[0]).select("doc_id", "base_sha256")
    assert collected(got) == sorted([(i, brute.sha(brute.spans_of(t, forms))) for i, t in rows], key=str)


def test_wording_of_known_identifiers_finds_others(spark):
    seeds = [(k, f"please call Mara on +1 (555) 010-0{k}99 today") for k in range(6)]
    docs = spark.createDataFrame([*seeds, (9, "then call Mara on 555-0142x now"), (10, "room is on 4th")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in identifiers.find_identifiers(docs).collect()}
    assert found[9] == [("context", 18, 27)] and found[10] == []


def context_values(spark, text: str) -> set[str]:
    row = identifiers.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    return {text[s.start : s.end] for s in row.spans if s.kind == "context"}


def test_found_identifiers_lead_to_further_wordings(spark):
    # each wording introduces mostly what the one before it does, and a few badge numbers more
    phones = [f"+1 (555) 010-{k:04}" for k in range(400)]
    badges = [f"B{k}-771" for k in range(1000, 1140)]
    named = {
        "reach Mara": phones + badges[:100],
        "staff badge": badges[:130],
        "door pass": badges[100:138],
        "locker tag": badges[130:139],
        "meeting room": [*badges[:2], *(f"R{k}-5" for k in range(100, 120))],
    }
    text = "\n".join(f"the {wording} {value}, today" for wording, values in named.items() for value in values)
    assert context_values(spark, text) == set(badges[:139])


def test_labels_of_one_word_and_long_values(spark):
    long = "7" + "ab-4" * 40
    groups = "FR14 2004 1010 0505 0001 3002 6060 1234"
    values = [*(f"+1 (555) 010-0{k}99" for k in range(9)), "555-0142", long]
    text = "\n".join(f"Name: Mara\n  Phone:      {value}" for value in values) + f"\nthe Phone: {groups}\nFloor: 4th-2"
    text += "".join(f"\nthe phone: +1 (555) 011-0{k}99" for k in range(9))
    assert context_values(spark, text) == {"555-0142", long, groups}


def test_positions_of_many_matches(spark):
    text = "".join(f"m{k}@host.example é {'.' * (k % 5)}10.0.{k}.7 tok: " for k in range(300)) + "end"
    row = identifiers.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    got = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind != "context")
    assert got == brute.spans_of(text, brute.IDENTIFIERS) and len(row.spans) > 500


def test_names_and_constants_mark_secret_literals(spark):
    text = 'seed = "q9Zr-77pLk!2w"\ntitle = "Quarterly-Report-7"\ndb_passphrase = seed\n'
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start : s.end] for s in row.secrets] == ["q9Zr-77pLk!2w"]
    clean = secrets.redact_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert "q9Zr" not in clean[0].text and clean[1].text is None


@pytest.mark.parametrize(
    "line",
    [
        'db_passphrase: str = "{}"',
        "def connect(host, db_passphrase: Optional[Dict[str, str]] | None = '{}'):",
        'const dbPassphrase: string="{}";',
        'private val dbPassphrase: String? = "{}"',
        "static DB_PASSPHRASE: &'static str = \"{}\";",
        'os.environ["DB_PASSPHRASE"] = "{}"',
        "settings['db']['passphrase'] = '{}'",
        "db_passphrase: {}",
        "db_passphrase: {}= and more",
    ],
)
def test_secret_literals_in_forms_of_assignment(line):
    # the value is made up for the test
    text = line.format("q9Zr-77pLk!2w")
    assert [text[a:b].rstrip("=") for _, a, b in secrets.find_spans(text, 0.35)] == ["q9Zr-77pLk!2w"]


def test_types_end_before_the_next_name():
    text = 'def f(passphrase: List[str], title="Quarterly-Report-7", check=(passphrase: str) => "Quarterly-Report-7")'
    assert secrets.find_spans(text, 0.35) == []


def test_long_white_space_keeps_its_ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(packing.default_rank_file(), "rb") as file:
        encode = packing.encoder(file.read(), packing.SPECIAL_TOKENS)
    gap = " " * 1_000_000
    for text in (f"one{gap}two", gap, f"one <|endoftext|>{gap}", f"{gap[:70_000]}\n\xa0!{gap[:65_536]}\x1c", "x" * 300_000):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark, source, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in rows}
    pieces = packing.packing_report(spark, source[0]).collect()
    ends, fill = dict.fromkeys(ids, 0), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        ends[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : ends[p.doc_id]].tobytes())
    assert ends == {i: len(x) for i, x in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert max(fill.values()) <= 1024


def test_best_fill_is_best():
    chance = random.Random(3)
    for _ in range(50):
        counts = {chance.randint(1, 30): chance.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = packing.best_fill(counts, 50)
        assert all(n <= counts[length] for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= 50)


def test_similar_vectors(spark):
    chance = np.random.default_rng(2)
    vectors = chance.integers(-9, 9, (300, 6))
    rows = [*((k, v.tolist()) for k, v in enumerate(vectors)), (7, vectors[7].tolist()), (400, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_products(table, table.where("vec_id % 20 = 0"), 5, query_block=8, bucket=32)
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:5]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert collected(got) == sorted(want, key=str)


def test_similar_vectors_report(spark, tmp_path):
    chance = np.random.default_rng(9)
    rows = [(k, v.tolist()) for k, v in enumerate(chance.normal(0, 1, (90, 4)))]
    rows += [(100, None), (120, [0.5, None, 0.1, 0.2]), (140, [float("nan"), 1.0, 1.0, 1.0]), (160, [1.0, float("-inf"), 0.0, 0.0])]
    rows += [(180, rows[7][1]), (181, rows[7][1])]  # a tie
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = {k: np.floor(64 * np.array(v, np.float32).astype(float)) for k, v in rows if k < 100 or k >= 180}
    want = []
    for q in (k for k in kept if k % 20 == 0):
        best = sorted((-int(kept[q] @ v), k) for k, v in kept.items() if k != q)[:20]
        want += [(q, n + 1, k, -score) for n, (score, k) in enumerate(best)]
    assert collected(topk.similar_vectors_report(spark, str(tmp_path))) == sorted(want, key=str)


def test_long_chains_are_joined_in_few_rounds(spark, monkeypatch):
    steps = []
    inner = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: steps.append(1) or inner(df))
    links = [(k, k + 1) for k in range(400)] + [(1000, 1002), (1001, 1002), (1001, 1003)]
    found = {r.node: r.root for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[k] for k in range(401)} == {found[0]} and {found[k] for k in range(1000, 1004)} == {found[1000]}
    assert found[0] != found[1000] and len(steps) < 25


def test_passages_with_a_common_end_are_looked_up_at_once():
    """A phrase that ends many passages costs a text full of it no comparison with each."""
    items = [(str(k), f"p{k} of the") for k in range(20_000)]
    (search,) = decontamination.build_searches(items, 3)
    compared = 0

    class Word(bytes):
        __hash__ = bytes.__hash__

        def __eq__(self, other):
            nonlocal compared
            compared += 1
            return bytes.__eq__(self, other)

    found = list(search.find([Word(w) for w in b"x of the p7 of the".split() * 50]))
    assert found == [(at, {"7"}) for at in range(3, 300, 6)]
    assert compared < 5000


def test_quality_scores(spark, rows):
    """Scores equal those of plainly counted features, and the weights are the likeliest ones."""
    weights = np.linspace(-1, 1, 12)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = quality.score_quality(docs, quality.QualityModel(weights, 0.5)).collect()
    assert len(got) == len(rows)
    for (_, text), row in zip(rows, got):
        odds = np.exp(np.dot(weights, brute.quality_features(text)) - 0.5) * 3 / 7
        assert row.score == pytest.approx(odds / (1 + odds))
        assert row.predicted == (row.score >= 0.3)

    # one good and one bad document: every pair has the same gap
    good, bad = np.array([[1.0, 2.0]]), np.array([[0.0, 0.0]])
    best = quality.rank_pairs(good, bad, pairs=10, penalty=0.1)

    def loss(w):
        return np.log1p(np.exp(-(good - bad)[0] @ w)) + 0.05 * w @ w

    nearby = [best + np.array([a, b]) for a in (-0.01, 0, 0.01) for b in (-0.01, 0, 0.01) if a or b]
    assert all(loss(best) < loss(w) for w in nearby)


def test_quality_learns_from_every_label(spark):
    """However few labels the search starts from, the weights are the likeliest for all pairs."""
    chance = random.Random(3)
    texts = [" ".join(chance.choices(["Ka", "lo.", "mir", "te", "42", "#"], k=chance.randint(3, 60))) for _ in range(80)]
    marks = [int(chance.random() < (0.8 if len(text) > 90 else 0.3)) for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, max_labels=9, penalty=0.01)
    values = np.array([quality.features(text.encode()) for text in texts])
    good, bad = (values[np.array(marks) == mark] for mark in (1, 0))
    gaps = (good[:, None] - bad).reshape(-1, values.shape[1])
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ model.weights))) / len(gaps) - 0.01 * model.weights
    assert abs(slope).max() < 1e-5
    assert sum(values @ model.weights < model.centre - 1e-9) == len(bad)


def test_language_and_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.language_report(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.quality_report(spark, folder).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


@pytest.mark.parametrize("part", [3, 7, 1 << 20])
def test_letter_groups_of_cut_texts(monkeypatch, part):
    monkeypatch.setattr(language, "SLICE_CHARS", part)
    texts = ["", " ", "Ab", "a  --  b", "one, two;  three 4 five", "ÉÉ ñandú!!", "x" * 30, "ab cd " * 9]
    rows, grams, numbers = language.gram_counts(texts, language.letter_table())
    found = dict(zip(zip(rows.tolist(), grams.tolist()), numbers.tolist()))
    assert found == {(i, g): n for i, text in enumerate(texts) for g, n in brute.letter_groups(text).items()}


def test_language_equals_plain_ranking(spark):
    known = [("aa", "the cat sat on the mat"), ("aa", "then that hat"), ("bb", "el gato se sienta"), ("bb", "la mesa ésta"), (None, "x")]
    texts = ["that cat", "la gata", "THE mesa", "zzz", "12", None, "the the the the"]
    profiles = language.learn_profiles(spark.createDataFrame(known, "lang string, text string"), size=30)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.lang_pred, round(r.score, 9)) for r in sorted(language.identify(docs, profiles, size=30).collect())]
    assert found == [brute.language(text, known, 30) for text in texts]


def test_texts_without_letters_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, None, "aa"), (2, "12 !", "aa"), (3, "word", "aa"), (4, "\U00020020", "aa")], schema)
    found = language.identify(docs.drop("lang"), language.learn_profiles(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "aa", 4: "aa"}
    none = spark.createDataFrame([], schema)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.repeated_spans(none).count() == 0
    assert identifiers.find_identifiers(none).count() == 0
    assert quality.score_quality(docs, quality.fit_quality(none, labels)).where("predicted = 1").count() == 4
    assert topk.top_products(*[spark.createDataFrame([], "vec_id long, vector array<long>")] * 2).count() == 0
