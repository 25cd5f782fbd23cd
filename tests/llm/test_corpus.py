"""Corpus operators against plain Python, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylake.llm import disclosure, exact_dedup, line_dedup, mixing, ngram_join, packing, quality, token_counts, toxicity, vector_links

SCHEMA = "doc_id long, text string, source string, row string, copy string, size string, removed string"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "   ", "\n", "One", "ONE", "a b c d", "a  b\tc\nd", "É é", "x" * 60_000, "1 " * 30_000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(40, 120))
        for edits in (0, 0, 1, 2, 3, 6):
            near = base[:]
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("\n".join(" ".join(near[k : k + 9]) for k in range(0, len(near), 9)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, near copies, and columns whose names the operators might use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "r", "c", "z", "m") for i, t in enumerate(_texts(), 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_similar_documents_match_all_pairs(docs, nothing):
    texts = _by_id(docs)
    sets = {}
    for i, text in texts.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert ngram_join.ngram_components(nothing).count() == 0


def test_similar_documents_without_own_ids(spark):
    words = [f"w{i}" for i in range(100)]
    near, other = " ".join([*words[:-1], "x"]), " ".join(reversed(words))
    rows = [(1, " ".join(words)), (None, near), (5, other), (5, "something else"), (3, other + " y")]
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, 96, 1), (None, 96, 1), (5, 96, 3), (5, 1, 5), (3, 97, 3)}


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (2, 3)])  # tiny primes make different texts collide
def test_exact_copies(docs, nothing, primes):
    groups = collections.defaultdict(list)
    for i, text in _by_id(docs).items():
        groups[text.encode().lower()].append(i)
    wanted = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_copies(docs, primes).collect()} == wanted
    assert exact_dedup.exact_copies(nothing).count() == 0


def test_fingerprints_compose():
    left, right = os.urandom(5000), os.urandom(9001)
    for k, prime in enumerate(exact_dedup.PRIMES):
        parts = [exact_dedup.fingerprint(x)[k] for x in (left, right)]
        assert exact_dedup.combine(*parts, len(right), prime) == exact_dedup.fingerprint(left + right)[k]


def test_removed_lines_stand_earlier(docs, nothing):
    texts, seen, gone = _by_id(docs), set(), collections.defaultdict(set)
    for i in sorted(texts):
        lines = [x.strip(" ") for x in texts[i].split("\n")]
        at = [k for k, x in enumerate(lines) if x]
        for k in range(max(1, len(at) - 2) if at else 0):
            run = tuple(lines[j] for j in at[k : k + 3])
            if run in seen:
                gone[i].update(at[k : k + 3])
            seen.add(run)
    result = line_dedup.drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    for r in result.collect():
        assert (r.text or "") == "\n".join(x for k, x in enumerate(texts[r.doc_id].split("\n")) if k not in gone[r.doc_id])
        assert r.removed_lines == len(gone[r.doc_id]) and r["removed"] == "m"
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_passage_inside_a_line_is_removed_once(spark):
    rng = random.Random(5)

    def sentences(n: int) -> str:
        return " ".join(" ".join(f"w{rng.randrange(9999)}" for _ in range(10)) + "." for _ in range(n))

    passage, own = sentences(5), [sentences(4) for _ in range(4)]
    docs = spark.createDataFrame([(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}\nend")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (f"{own[0]} {passage} {own[1]}", 0), 2: (f"{own[2]} {own[3]}\nend", 5)}


def test_passage_is_found_however_it_is_broken_into_lines(spark):
    rng = random.Random(7)
    said = [" ".join(f"w{rng.randrange(9999)}" for _ in range(6)) + "." for _ in range(6)]
    forms = [" ".join(said), "\n".join(" ".join(said[k : k + 2]) for k in (0, 2, 4)), "\n".join(said)]
    docs = spark.createDataFrame([(i, f"own {i} beginning of a text.\n{form}\nown {i} end of a text.") for i, form in enumerate(forms)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[0][1] == 0 and all(found[i] == (f"own {i} beginning of a text.\nown {i} end of a text.", 6) for i in (1, 2))


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = docs.sparkSession.createDataFrame([(900, "one<|endoftext|> two <|endoftext|>"), (901, "<|endoftext|")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(marked)
    packed = packing.pack_documents(docs, 1024, keep_ids=True).toPandas()
    for i, text in _by_id(docs).items():
        own = packed[packed.doc_id == i].sort_values("piece")
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        assert b"".join(own.ids) == ids.tobytes() and (own.length.iloc[1:] == 1024).all()
        assert [zlib.crc32(x) for x in own.ids] == list(own.ids_crc32) and list(own.start) == [0, *own.length.cumsum()[:-1]]
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert packing.pack_documents(nothing).count() == 0


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 1024, 20_000)
    sequence, _ = packing.pack_lengths(lengths, 1024)
    assert len(np.unique(sequence)) <= 1.02 * lengths.sum() / 1024  # even lengths are the hardest to pack
    assert np.bincount(sequence, lengths).max() <= 1024


def test_spaces_do_not_change_token_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encode = packing.token_encoder(f.read())
    from tokenizers import Tokenizer

    rng = random.Random(2)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _ in range(500):
        text = "".join(rng.choice(["a", "Bc", " ", " ", "\n", "\t", " ", "é", "'s", "12", "!"]) for _ in range(20))
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_mixture_reaches_its_weights(spark, docs, nothing):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.when(F.col("id") % 10 == 0, "few").otherwise("many").alias("source"))
    mixed = mixing.mix_sources(many, {"few": 1, "many": 1}, amount=2.0).groupBy("source").count()
    assert all(abs(r["count"] - 20_000) < 800 for r in mixed.collect())
    assert mixing.mix_sources(docs).columns == ["doc_id", "text", "source", "row", "size", "removed", "copy"]
    assert mixing.mix_sources(docs, {}).count() == mixing.mix_sources(nothing).count() == 0


def test_token_counts_are_greedy(docs, nothing):
    counter = token_counts.PieceCounter([b"a", b"b", b"c", b"ab", b"abc", b"bca", b"cab"])
    pieces = {b"a", b"b", b"c", b"ab", b"abc", b"bca", b"cab"}
    rng = random.Random(1)
    for _ in range(500):
        word = bytes(rng.choices(b"abc", k=rng.randint(0, 12)))
        at = n = 0
        while at < len(word):
            at += next(k for k in (3, 2, 1) if word[at : at + k] in pieces and at + k <= len(word))
            n += 1
        assert counter.count(word) == n
    assert token_counts.count_tokens(docs).where("n_tokens = 0").count() == 2
    assert token_counts.count_tokens(nothing).count() == 0


def test_vectors_link_above_the_threshold(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    x = np.repeat(centres, 12, 0) + 0.22 * rng.normal(size=(480, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(480, x[0].tolist()), (481, None), (482, []), (483, [0.0] * 24), (484, [float("nan")] * 24), (485, [None] * 24)]
    found = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().sort_values("vec_id")
    unit = np.vstack([x, x[:1]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = ((unit @ unit.T >= 0.9).sum(1) - 1).astype(int)
    assert (found.n_links.to_numpy()[:481] <= links).all() and found.n_links.sum() >= 0.9 * links.sum() > 0
    assert (found.n_links[found.vec_id > 480] == 0).all() and found.kept[found.vec_id > 480].all()


def test_personal_data_matches_plain_patterns(spark, nothing):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    # Made-up data: no address, card or number here is real.
    texts = [None, "", "a@b.c_x@y.com 1.2.3.4.5.6.7.8 300.1.1.1", "é +1 (386) 555-3733, 4041-8949 7460 8795", "7" * 20_000 + "@", "u@mail.example " * 700]
    rng = random.Random(5)
    pieces = [" ", " ", "-", ".", "+", "(", ")", "@", "a", "é", "😀", "1", "22", "333", "4111 1111 1111 1111", "+91 98 765 432 10", "u@x.co", "10.0.0.255", "\n", ","]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {
            "email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in match.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
        }[kind]

    found = disclosure.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sums = {r.doc_id: r.base_sha256 for r in disclosure.disclosure_digest(found.withColumn("spans", F.col("base"))).collect()}
    found = found.collect()
    for r in found:
        text = texts[r.doc_id] or ""
        own = [(s.kind, s.start, s.end) for s in r.base]
        assert all(text[s.start : s.end] == s.value for s in r.base)
        wanted = [(kind, *m.span()) for kind, pattern in plain.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
        wanted.sort(key=lambda w: w[1])  # kinds stay as listed
        assert own == wanted
        assert sums[r.doc_id] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in wanted).encode()).hexdigest()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in sorted(found, key=lambda r: r.doc_id)[2:4]] == [(2, 2, 0, 0), (0, 0, 1, 1)]
    assert disclosure.find_disclosures(nothing).count() == 0


def test_revealing_words_are_removed(spark):
    # Made-up texts: one address always stands beside one rare nickname.
    texts = [f"plain words number {i}" for i in range(60)] + [f"ask Zorblax at z@mail.example today {i}" for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    safe = {r.doc_id: r.text for r in disclosure.sanitise(docs, found).collect()}
    assert safe[0] == texts[0] and all("Zorblax" not in safe[i] and "[email]" in safe[i] for i in range(60, 64))


def test_words_beside_single_values_are_removed(spark):
    # Made-up texts: every address stands in one text, and copies repeat a harmless word beside one.
    plain = [f"plain words number {i}" for i in range(90)]
    texts = [*plain, *[f"ask Zorblax at u{i}@mail.example today {i}" for i in range(5)], *["quiet Harbour of v@other.example"] * 6]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    safe = {r.doc_id: r.text for r in disclosure.sanitise(docs, disclosure.find_disclosures(docs)).collect()}
    assert all("Zorblax" not in safe[i] and "[email]" in safe[i] for i in range(90, 95))
    assert all(safe[i] == "quiet Harbour of [email]" for i in range(95, 101)) and safe[0] == texts[0]


def test_revealing_words_go_from_every_text(spark):
    # Made-up texts: a nickname stands on the line above an address, and in one text without it.
    texts = [*[f"plain words number {i}" for i in range(60)], *[f"from Zorblax {i}\nz@mail.example" for i in range(6)], "Zorblax was here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    safe = {r.doc_id: r.text for r in disclosure.sanitise(docs, disclosure.find_disclosures(docs)).collect()}
    assert safe[0] == texts[0] and all("Zorblax" not in safe[i] for i in range(60, 67)) and "was here" in safe[66]


def test_labels_are_learned(spark, nothing):
    # Made-up texts: the insult is an invented word, and shouting marks poor quality.
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sol", "var") for c in ("a", "e", "i", "o")]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=40)
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        for _ in range(3 * toxic):
            text[rng.randrange(40)] = "grumpf" + rng.choice(words)
        rows.append((i, " ".join(w if good else w.upper() + "!!" for w in text)))
        labels.append((i, good, toxic))
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (602, None, None)], "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") % 4 != 1
    for name, found, at in (("toxic", toxicity.score_toxicity(docs, marks, learn), 0.3), ("quality", quality.score_quality(docs, marks, learn), 0.5)):
        scores = {r.doc_id: r.score for r in found.collect()}
        held = [x for x in labels if x[0] % 4 == 1]
        right = sum((scores[i] >= at) == (toxic if name == "toxic" else good) for i, good, toxic in held)
        assert len(scores) == 602 and right >= 0.95 * len(held) and all(0 <= s <= 1 for s in scores.values())
        assert scores[600] == scores[601]
    none = marks.limit(0)
    assert toxicity.score_toxicity(docs, none, learn).count() == quality.score_quality(docs, none, learn).count() == 602
    assert toxicity.score_toxicity(nothing, marks, learn).count() == quality.score_quality(nothing, marks, learn).count() == 0


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(0)
    push, step = np.exp(rng.normal(size=5)), np.exp(rng.normal(size=(2, 2)))
    total = np.zeros((5, 2))
    for labels in np.ndindex(*(2,) * 5):
        weight = np.prod([push[t] if y else 1 for t, y in enumerate(labels)]) * np.prod([step[a, b] for a, b in zip(labels, labels[1:], strict=False)])
        total[np.arange(5), labels] += weight
    joined = toxicity.chain_odds(np.r_[push[:2], push, 1.0], np.array([2, 0, 5, 1]), step)
    assert np.allclose(joined[2:7], total[:, 1] / total[:, 0])
