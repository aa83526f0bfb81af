"""The text operators on small tables with odd rows, against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (byte_bpe, dart_minhash, fingerprints, line_alignment, nearest_examples, packing, pseudonyms, quality,
                         secret_scan, token_counts)
from tessera.llm.shared import numbered_shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, n_deleted int"


def words(start, n):
    return " ".join(f"w{(start * 7919 + i * 31) % 100003}" for i in range(n))


PASSAGE = words(500, 60)
NEAR = words(900, 200)


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, a shared passage, nulls, repeated ids, an extra column."""
    rows = [(1, words(1, 80)), (2, words(2, 80) + "\n" + PASSAGE), (3, PASSAGE + "\n" + words(3, 80)), (4, NEAR),
            (5, NEAR + " end"), (6, words(1, 80)), (7, ""), (8, None), (None, words(8, 50)), (None, None), (9, words(9, 40)),
            (9, words(9, 40)), (9, words(10, 40)), (10, "one two"), (11, words(11, 30_000))]
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, "s", len(t or ""), "k", 7) for i, t in rows], SCHEMA)


OPERATORS = {
    "token counts": lambda docs: token_counts.section_token_counts(docs, byte_bpe.read_ranks()),
    "passages": line_alignment.without_copied_passages,
    "fingerprints": fingerprints.neighbour_fingerprints,
    "quality": quality.judged,
    "secrets": secret_scan.found_secrets,
    "classes": dart_minhash.text_classes,
    "personal data": lambda docs: pseudonyms.without_personal_data(docs, "k"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(name, docs):
    assert OPERATORS[name](docs).count() == docs.count()
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_near_copies_share_a_class(docs):
    classes = {(r.doc_id, r.class_id) for r in dart_minhash.text_classes(docs).collect()}
    assert {(4, 4), (5, 4), (1, 1), (6, 1), (7, 7), (8, 7), (None, 7), (None, None), (9, 9), (2, 2), (3, 3)} <= classes
    kept = Counter(r.doc_id for r in dart_minhash.without_near_copies(docs).collect())
    assert not {5, 6, 8} & set(kept) and {1, 2, 3, 4, 7, 9, 10, 11} <= set(kept)


def test_no_similar_pair_is_left_out_of_the_comparisons(spark):
    draw = random.Random(5)
    texts = {}
    for i in range(120):
        text = words(i % 3, 60 + i % 3 * 40).split()
        for _ in range(draw.randrange(6)):
            text[draw.randrange(len(text))] = f"changed{draw.randrange(4)}"
        texts[f"{i:03}"] = numbered_shingles(" ".join(text[draw.randrange(6):])) >> 32
    shingles = spark.createDataFrame([(k, x.astype("<u4").tobytes()) for k, x in texts.items()], "key string, shingles binary")
    found = dart_minhash._sharing_rare_shingles(shingles.selectExpr("key", "key as component"), shingles, 0.8)
    similar = {(a, b) for a in texts for b in texts if a > b and dart_minhash.similarity(texts[a], texts[b]) >= 0.8}
    assert len(similar) > 100 and similar <= {tuple(r) for r in found.collect()}


def test_passages_go_from_the_later_document(docs):
    texts = {r.doc_id: r.text for r in line_alignment.without_copied_passages(docs).collect() if r.doc_id}
    assert PASSAGE in texts[2] and texts[3] == words(3, 80) and texts[6] == "" and texts[8] is None and texts[1] == words(1, 80)


def test_passages_of_short_lines_go_too(spark):
    verse = "\n".join(words(i, 3) for i in range(20))
    table = spark.createDataFrame([(1, words(1, 30) + "\n" + verse), (2, verse + "\n" + words(2, 30))], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in line_alignment.without_copied_passages(table).collect()}
    assert texts == {1: words(1, 30) + "\n" + verse, 2: words(2, 30)}


def test_fingerprints_compare_with_the_next_document(spark):
    texts = [words(i % 40, 30 + i) for i in range(90)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in fingerprints.neighbour_fingerprints(table).collect()}
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        expected = fingerprints.compare(text, fingerprints.sketch(text), following, fingerprints.sketch(following))
        assert tuple(rows[i][field] for field in fingerprints.FIELDS) == expected


def test_statistics_and_outliers(spark):
    rows = [(i, words(i, 60 + i % 50)) for i in range(300)] + [(1000 + i, " ".join(f"w{i}{k}***" for k in range(60))) for i in range(20)]
    rows += [(2000, "a b c d e f g h " * 5), (2001, "x\ny\nx\n\n\nx")]
    table = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality.judged(table).collect()}
    assert all(found[i].kept for i in range(300)) and not any(found[1000 + i].kept for i in range(20))
    assert found[2000].n_repeat_words == 40 and found[2000].base_failed and found[2001].n_dup_lines == 2
    assert found[1000].n_symbols == 180 and found[1000].word_chars == sum(map(len, rows[300][1].split()))


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data; the first card number passes the check sum, the second does not.
    text = "Call +1 (499) 555-6503 or a.b7@mail.example.com, 4111 1111 1111 1111, 4111111111111112, 10.0.200.7, 1984-02-29, 31/12/1999, 30.02.2001."
    table = spark.createDataFrame([(1, text), (2, text[::1]), (3, None)], "doc_id long, text string")
    first, second, none = (r.text for r in pseudonyms.without_personal_data(table, "k").orderBy("doc_id").collect())
    assert first == second and none is None
    form = r"Call \+1 \(\d{3}\) \d{3}-\d{4} or [a-z]\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.[a-z]{3}, (\d{4}( \d{4}){3}), 4111111111111112, " \
           r"\d+\.\d+\.\d+\.\d+, \d{4}-\d\d-\d\d, \d\d/\d\d/\d{4}, 30\.02\.2001\."
    match = re.fullmatch(form, first)
    assert match and not any(value in first for value in ("555-6503", "a.b7@mail", "4111 1111", "10.0.200.7", "1984-02-29", "31/12/1999"))
    digits = [int(c) for c in match[1].replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_phone_numbers_stay_linked_in_every_layout(spark):
    # Invented phone numbers.
    texts = ["+1 499 555 6503", "+1 (499) 555-6503", "+14995556503", "(499) 555-6503", "499-555-6503", "0171 5556503", "020 7946 0958"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonyms.without_personal_data(table, "k").orderBy("doc_id").collect()]
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(texts, new))
    assert len({re.sub(r"\D", "", text)[-10:] for text in new[:5]}) == 1


def test_dates_with_the_month_first(spark):
    days = spark.sql("select date_format(day, 'MM/dd/yyyy') as text from (select explode(sequence(date'1990-01-01', date'1999-12-31')) as day) where day(day) > 12")
    new = [r.text for r in days.select(pseudonyms.pseudonymised(days.text, "k").alias("text")).collect()]
    assert len(set(new)) == len(new) and all(int(text[:2]) <= 12 < int(text[3:5]) for text in new)
    assert len(set(new) - {r.text for r in days.collect()}) > 0.9 * len(new)


def test_pseudonymous_dates_stay_apart(spark):
    days = spark.sql("select explode(sequence(date'1904-01-01', date'2099-12-31')) as day").selectExpr("cast(day as string) as text")
    new = days.select(pseudonyms.pseudonymised(days.text, "k").alias("text"))
    assert new.distinct().count() == days.count() == new.join(days, "text").count()


def test_packing_places_every_piece(docs):
    from pyspark.sql import functions as F
    rows = packing.packed(docs, F.length("text"), (64, 1024)).collect()
    lengths = sorted(len(r.text) for r in docs.collect() if r.text)
    assert sum(r.end - r.start for r in rows) == sum(lengths)
    assert all(r.offset + r.end - r.start <= r.capacity for r in rows)


def test_documents_are_measured_in_tokens(spark, tmp_path):
    text = "the house and the garden " * 1000  # more bytes than the longest sequence holds, but fewer tokens
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokens = len(byte_bpe.Codec(byte_bpe.read_ranks()).encode(text))
    rows = {r.doc_id: (r.start, r.end) for r in packing.packed_documents(spark, str(tmp_path)).collect()}
    assert len(text) > max(packing.LENGTHS) > tokens and rows == {1: (0, tokens + 1), 2: (0, 1)}


def test_toxicity_learns_from_examples(spark):
    # Invented insults mark the toxic texts.
    rows = [(i, words(i, 60) + (" zounds blaggard" if i % 4 == 0 else "")) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 300)] + [(None, 1), (5000, None)], "doc_id long, label int")
    index = nearest_examples.fit_examples(table, labels)
    scores = {r.doc_id: r.score for r in nearest_examples.scored(table, index).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and scores[400] == scores[401] < 0.5
    columns, value = index.vector(*index.terms.count(rows[0][1]))
    best, cosines = index.nearest(columns, value)
    every = [index.nearest(columns, value, without=i)[1][0] for i in best[:1]]
    assert cosines[0] >= max(every) and len(best) == nearest_examples.NEAREST


def test_blocks_are_skipped_and_the_nearest_stay_exact(monkeypatch):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"s{i % 20}w{w}" for w in draw.integers(0, 30, draw.integers(1, 40))) + " common" for i in range(900)]
    texts[5:8] = [texts[4]] * 3
    terms = nearest_examples.Vocabulary(sorted({word for text in texts for word in text.split()}), [])
    weights = draw.uniform(1, 9, len(terms))
    found = [terms.count(text) for text in texts]
    counts = np.concatenate([np.column_stack([np.full(len(columns), i), columns, n]) for i, (columns, n) in enumerate(found)])
    ids = draw.permutation(900)
    index = nearest_examples.ExampleIndex(terms, weights, counts, np.arange(900) % 2, ids, 0.5)
    vectors = np.zeros((900, len(terms)))
    for i, (columns, n) in enumerate(found):
        vectors[i, columns] = (1 + np.log(n)) * weights[columns]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    searched, cosines_of = [], index.cosines
    monkeypatch.setattr(index, "cosines", lambda lists, value: searched.extend(set(index.block[lists])) or cosines_of(lists, value))
    for i in range(0, 900, 9):
        best, cosines = index.nearest(*index.vector(*found[i]))
        every = vectors @ vectors[i]
        assert np.allclose(cosines, np.sort(every)[::-1][:nearest_examples.NEAREST])
        assert np.allclose(every[np.argsort(ids)][index.ids[best]], cosines)
    assert 0 < len(searched) < 100 * index.n_blocks / 2


def test_no_examples_give_a_score_without_evidence(spark):
    table = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    rows = nearest_examples.scored(table, nearest_examples.fit_examples(table, none)).collect()
    assert len(rows) == 2 and all(0 <= r.score <= 1 and r.evidence == [] for r in rows)


def test_nearest_examples_share_the_text_itself(spark):
    # Invented texts on twenty subjects; only the insult, in every tenth text, tells the classes apart.
    rows = [(i, words(i % 20, 40) + (" blaggard" if i % 10 == 0 else "")) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, label int")
    found = nearest_examples.scored(table, nearest_examples.fit_examples(table, labels)).where("doc_id >= 300").collect()
    assert len(found) == 100 and all(near.doc_id % 20 == r.doc_id % 20 for r in found for near in r.evidence)


def test_pipeline_stages_take_effect(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {1, 2, 3, 4} <= ids and not {5, 6, 7, 8, 10} & ids


@pytest.mark.parametrize("fault", ["symbols", "copied lines", "repeats", "long words"])
def test_each_statistic_can_reject_by_itself(spark, fault):
    """Invented texts of new words in lines of ten; the last one has a single fault."""
    draw = random.Random(8)

    def line(n=10):
        return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))

    texts = ["\n".join(line() for _ in range(draw.randint(15, 40))) for _ in range(300)]
    again = line(39)
    texts.append({"symbols": "\n".join(line() + " # $" for _ in range(30)), "copied lines": "\n".join(f"{line()}\nShare\nReply\nShare" for _ in range(30)),
                  "repeats": "\n".join([again, *(line() for _ in range(32)), again]), "long words": line(100).replace(" ", "") + " " + line(50)}[fault])
    table = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: r for r in quality.judged(table).collect()}
    assert not judged[300].base_failed and [i for i, r in judged.items() if not r.kept] == [300]


@pytest.mark.parametrize("name", ["without_copied_passages", "without_outliers", "without_near_copies"])
def test_columns_with_the_names_of_helpers_stay(docs, name):
    job = {"without_copied_passages": line_alignment.without_copied_passages, "without_outliers": quality.without_outliers,
           "without_near_copies": dart_minhash.without_near_copies}[name]
    helpers = ["deleted_places", "deleted_from", "gone_id", "gone_text", "gone_key", "Document", "component", "distance", "kept"]
    table = docs.select("*", *[F.lit(name).alias(name) for name in helpers])
    left = job(table)
    assert set(table.columns) <= set(left.columns) and left.count() == job(docs).count()
    assert all(row[name] == name for row in left.collect() for name in helpers)
    assert job(table.limit(0)).count() == 0


def test_empty_tables_pass_all_stages(spark, docs):
    table = docs.select("doc_id", "text", "lang", "source", "n_chars").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, "")
        assert table.count() == 0


def test_classes_equal_brute_force(spark):
    """Invented texts in families of near copies, chained by small edits: whole classes, links by exact similarity."""
    draw = random.Random(11)
    texts = []
    for _ in range(60):
        text = [str(draw.randrange(10**6)) for _ in range(draw.choice((12, 60, 200)))]
        for _ in range(draw.randint(1, 8)):
            texts.append(" ".join(text))
            for _ in range(draw.randint(0, max(1, len(text) // 40))):
                text[draw.randrange(len(text))] = str(draw.randrange(10**6))
    shingles = [numbered_shingles(text) for text in texts]
    least = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j in range(i):
            if least[i] != least[j] and dart_minhash.similarity(a, shingles[j]) >= 0.8:
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in dart_minhash.text_classes(table).collect()}
    assert [found[i] for i in range(len(texts))] == least and len(set(least)) < len(texts) / 2
