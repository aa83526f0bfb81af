"""The parts of the text operators that work on one text, against plain definitions."""

import random

import numpy as np
import pytest

from tessera.llm import byte_bpe, dart_minhash, fingerprints, line_alignment, packing, secret_scan, shared, token_counts


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.Codec(byte_bpe.read_ranks())


def test_tree_encoding_equals_encoding_in_one_go(bpe, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF", 7)  # many joins even in short texts
    rng = random.Random(1)
    bits = ["don't", "'re", "'", "re", " ", "  ", "\n", "\n\n ", "word", "éà", "日本語", "😀", "12", "3", "!?", "—", " ", "x" * 40, "\t"]
    for _ in range(1500):
        text = "".join(rng.choices(bits, k=rng.randrange(0, 30)))
        ids = bpe.encode(text)
        assert ids == bpe._text.encode_ordinary(text), text
        assert bpe.decode(ids) == text.encode()


def test_runs_too_long_for_backtracking(bpe):
    text = "a" + " " * 300_000 + "b" * 20_000
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_crossing_tokens_follow_the_rule(bpe):
    text = "one\n\ntwo é😀 three"
    for rule in ("first", "middle", "last"):
        at = token_counts.deciding_characters(bpe, text, rule)
        assert len(at) == len(bpe.encode(text)) and (np.diff(at) >= 0).all() and at[-1] < len(text)
    with pytest.raises(KeyError):
        token_counts.deciding_characters(bpe, text, "any")


def test_signatures_agree_as_often_as_texts_are_alike():
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(600)]
    edited = [w if i % 50 else "changed" for i, w in enumerate(words)]
    a, b = (shared.numbered_shingles(" ".join(x)) for x in (words, edited))
    size = 4096
    agree = (dart_minhash.dart_signature(a, size) == dart_minhash.dart_signature(b, size)).mean()
    assert abs(agree - dart_minhash.similarity(a, b)) < 0.03


def test_repeated_shingles_carry_weight():
    once, thrice = (shared.numbered_shingles(" ".join(["a b c d e f g"] * n)) for n in (1, 3))
    assert len(np.unique(thrice)) == len(thrice) == 17
    assert dart_minhash.similarity(once, thrice) == pytest.approx(len(once) / len(thrice))


def test_fingerprints_estimate_and_merge():
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    whole, part = (fingerprints.sketch(" ".join(x)) for x in (words, words[:4000]))
    near, held = fingerprints.overlap(part, whole)
    assert abs(near - 0.2) < 0.05 and held > 0.95
    rest = fingerprints.sketch(" ".join(words[3996:]))
    assert np.array_equal(fingerprints.merged(part, rest), whole)
    empty = fingerprints.sketch("")
    assert fingerprints.overlap(empty, empty)[0] == 1.0 and fingerprints.overlap(empty, part)[0] == 0.0


def test_patience_alignment_deletes_common_blocks_only():
    assert line_alignment.aligned([1, 2, 3, 9, 5], [7, 2, 3, 4, 5]) == [(1, 1), (2, 2), (4, 4)]
    assert line_alignment.aligned([], [1]) == []
    assert line_alignment.copied_lines([1, 2, 3, 9, 5], [5, 20, 20, 5, 5], [7, 2, 3, 4, 5], 25) == [1, 2]


def test_repeated_and_moved_blocks_are_copies():
    a, b = [1, 2, 3], [4, 5, 6]
    assert line_alignment.copied_lines([*a, 9, *a], [10] * 7, [7, *a, 8]) == [0, 1, 2, 4, 5, 6]
    assert line_alignment.copied_lines([*b, 9, *a], [10] * 7, [*a, *b]) == [0, 1, 2, 4, 5, 6]


def test_copied_lines_equal_brute_force():
    rng = random.Random(6)
    for _ in range(2000):
        size = {line: rng.choice([0, 1, 3, 8, 30]) for line in range(6)}
        later, earlier = (rng.choices(range(6), k=rng.randrange(14)) for _ in range(2))
        held = {tuple(earlier[i:j]) for i in range(len(earlier)) for j in range(i + 1, len(earlier) + 1)}
        expected = {k for i in range(len(later)) for j in range(i + 1, len(later) + 1)
                    if tuple(later[i:j]) in held and sum(size[x] for x in later[i:j]) >= 25 for k in range(i, j)}
        found = set(line_alignment.copied_lines(later, [size[x] for x in later], earlier))
        assert found <= expected and all(size[later[k]] == 0 for k in expected - found)


def test_best_fit_wastes_little_and_overfills_nothing():
    rng = np.random.default_rng(4)
    sizes = np.sort(rng.integers(1, 4097, 3000))[::-1]
    sequence, offset, capacity = packing.best_fit(sizes, (1024, 2048, 4096))
    filled = np.bincount(sequence, sizes)
    final = np.zeros(len(filled), np.int64)
    final[sequence] = capacity
    assert (filled <= final).all() and filled.sum() / final.sum() > 0.95
    order = np.lexsort((offset, sequence))
    ends = (offset + sizes)[order]
    follows = np.diff(sequence[order]) == 0
    assert (offset[order][1:][follows] == ends[:-1][follows]).all()


def test_guess_cost_knows_what_is_easy():
    # Invented passwords.
    easy = ["password1", "qwertyuiop", "aaaaaaaaaaaa", "1987-05-12", "dragon2001"]
    hard = ["vK9$xq2LmZ8w", "tr7Gh0pWq3nB"]
    assert max(map(secret_scan.guess_cost, easy)) < 8 < min(map(secret_scan.guess_cost, hard))


def test_secret_formats():
    # Invented credentials.
    text = 'Password = "abc12345" x AKIAABCDEFGHIJKL12 ' + "0a" * 20 + " secret: token: abcdefghij passphrase is vK9$xq2LmZ8w"
    spans = secret_scan.secret_spans(text)
    assert [kind for kind, _, _ in spans] == ["assign", "access", "hex", "guess", "guess"][:len(spans)]
    assert text[slice(*spans[0][1:])] == 'Password = "abc12345' and text[slice(*spans[-1][1:])] == "vK9$xq2LmZ8w"
    assert secret_scan.secret_spans("") == []


@pytest.mark.parametrize("name", ["DB_PASSWORD=", "dbPass: ", "password: "])
@pytest.mark.parametrize("value", ["Tr$9!kq#Lm2vX", "Winter2024!x$Q9"])
def test_whole_credentials_are_found(name, value):
    # Invented credentials.
    text = f"{name}{value} and more"
    assert ("guess", len(name), len(name) + len(value)) in secret_scan.secret_spans(text)


def test_a_clause_after_a_known_format_adds_nothing():
    # An invented credential, and a word that only ends like one for a credential.
    assert [kind for kind, _, _ in secret_scan.secret_spans("token: vK9xq2LmZ8w, compass: vK9$xq2LmZ8w")] == ["assign"]


@pytest.mark.parametrize("text", [
    "Your password is required to continue.", "The password is incorrect", "The secret was discovered in 1920",
    "The secret is practice and patience.", "The token was invalid, and the api key is missing.", "His secret was kindness.",
    "Login: administrator", "Our password was changed."])
def test_plain_sentences_hold_no_secrets(text):
    assert secret_scan.secret_spans(text) == []


def test_the_alignment_decides_what_is_copied(monkeypatch):
    a, b = [1, 2, 3], [4, 5, 6]
    assert line_alignment.copied_lines([*b, 9, *a, *a], [10] * 10, [*a, *b]) == [0, 1, 2, 4, 5, 6, 7, 8, 9]
    # Only the first match of each alignment is kept here, so the rest must come from further ones.
    calls, align = [], line_alignment.aligned
    monkeypatch.setattr(line_alignment, "aligned", lambda *x: calls.append(1) or align(*x)[:1])
    assert line_alignment.copied_lines([*b, 9, *a, *a], [10] * 10, [*a, *b]) == [0, 1, 2, 4, 5, 6, 7, 8, 9]
    assert len(calls) >= 3


def test_likeness_is_close_to_the_exact_one_for_texts_of_any_length():
    """Mean error over pairs of invented texts that share half of their words."""
    draw = np.random.default_rng(6)
    for length, allowed in ((60, 0.12), (300, 0.06), (5000, 0.015)):
        errors = []
        for _ in range(60):
            words = [f"w{i}" for i in draw.integers(0, 10**6, 3 * length // 2)]
            a, b = " ".join(words[:length]), " ".join(words[length // 2:])
            exact = [set(fingerprints.shingle_hashes(x).tolist()) for x in (a, b)]
            near, _ = fingerprints.overlap(fingerprints.sketch(a), fingerprints.sketch(b))
            errors.append(abs(near - len(exact[0] & exact[1]) / len(exact[0] | exact[1])))
        assert np.mean(errors) < allowed


def test_fingerprints_stored_together_come_apart_again(spark):
    from tessera.llm import fingerprints

    rows = [(1, "0259760b", "00c72145"), (2, "", "00c72145"), (3, "0259760b", ""), (4, "", ""), (5, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint string, edited_fingerprint string")
    together = fingerprints._together(table)
    assert together.columns == ["doc_id", "fingerprint"]
    assert sorted(map(tuple, fingerprints._apart(together).collect())) == rows
