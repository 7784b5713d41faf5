"""Text operators on small made-up rows, odd rows included, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weatherloom.llm import html, jobs, mixing, near_duplicates, packing, pii, preferences, quality, sketches, stages, substrings, urls
from weatherloom.llm.tokens import WordEncoder, vocabulary_path

DOCUMENTS = "doc_id long, text string, source string, node string, n_rows int"


def prose(seed: int, n_words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeionrst", k=draw.randint(2, 8))) for _ in range(n_words))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, a near copy, a shared passage, nulls, empty and very long texts; names that clash inside."""
    base, passage = prose(1, 200), prose(2, 40)
    texts = [base, base, base.replace(base.split()[100], "changed", 1), f"{prose(3, 60)}\n{passage}", f"{passage} {prose(4, 70)}"]
    texts += [None, "", " \n ", "two words", prose(5, 9000), "same " * 80, base]
    rows = [(i, text, None if i % 4 == 3 else f"s{i % 3}", "x", 1) for i, text in enumerate(texts)]
    rows += [rows[0], (None, "no id here", "s1", None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_near_duplicates_share_a_class(documents):
    classes = {row["doc_id"]: row["class_id"] for row in near_duplicates.duplicate_classes(documents).collect()}
    assert {i for i, c in classes.items() if c == 0} == {0, 1, 2, 11}
    assert classes[5] == classes[6] and classes[3] != classes[4]


def test_similar_pairs_match_exact_jaccard(spark):
    draw = random.Random(7)
    texts = []
    for family in range(12):
        words = prose(100 + family, 120).split()
        for _ in range(6):
            edited = list(words)
            for _ in range(draw.choice([0, 1, 2, 12])):
                edited[draw.randrange(len(edited))] = "edited"
            texts.append(" ".join(edited))
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) >= 0.8 * len(one | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["class_id"] for row in near_duplicates.duplicate_classes(rows).collect()}
    assert got == dict(enumerate(root))


def test_links_in_a_crowd_of_similar_texts_are_found(spark):
    # made-up texts on one template: 0.77 alike, and every tenth has a partner that is 0.8 to 0.82 alike
    template, texts = prose(300, 400).split(), []
    for i in range(2200):
        words = template + [f"own{i}x{k}" for k in range(59)]
        if i >= 2000:
            words[-59:-47 + i % 4] = [f"own{10 * (i - 2000)}x{k}" for k in range(12 + i % 4)]
        texts.append(" ".join(words))
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    alike = [len(sets[i] & sets[10 * (i - 2000)]) / len(sets[i] | sets[10 * (i - 2000)]) for i in range(2000, 2200)]
    assert len(sets[1] & sets[2]) < 0.78 * len(sets[1] | sets[2]) and 0.8 <= min(alike) and max(alike) < 0.83
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["class_id"] for row in near_duplicates.duplicate_classes(rows).collect()}
    assert got == {i: i if i < 2000 else 10 * (i - 2000) for i in range(2200)}


def test_texts_of_a_crowd_are_fetched_once_per_round(spark, monkeypatch):
    # made-up near copies of one template, most of them too far from the first leader
    template, texts, draw = prose(301, 300).split(), [], random.Random(3)
    for i in range(300):
        words = list(template)
        for k in draw.sample(range(300), draw.randint(3, 9)):
            words[k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    written = []

    def stored(rows, name):
        table = stored_before(rows, name)
        if name in ("possible-pairs", "bucket-members") and "leader" not in table.columns:
            written.append(table.count() - table.select("node").distinct().count())
        return table

    stored_before = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", stored)
    near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(written) > 2 and not any(written)


def test_repeated_windows_are_removed_word_by_word(documents):
    rows = [(row["doc_id"], (row["text"] or "").split()) for row in documents.collect()]
    counts = Counter(tuple(words[i : i + 35]) for _, words in rows for i in range(len(words) - 34))
    expected = Counter()
    for doc_id, words in rows:
        gone = {i + k for i in range(len(words) - 34) if counts[tuple(words[i : i + 35])] > 1 for k in range(35)}
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(map(tuple, substrings.remove_repeats(documents).collect())) == expected


def test_packing_is_gapless_and_complete(documents):
    rows = packing.pack(packing.cut(documents)).collect()
    by_sequence: dict[int, list] = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append(row)
    for members in by_sequence.values():
        place = 0
        for row in sorted(members, key=lambda row: row["offset"]):
            assert row["offset"] == place
            place += row["length"]
        assert place <= packing.SEQUENCE_LENGTH
    longest = sorted((row["start"], bytes(row["ids"])) for row in rows if row["doc_id"] == 9)
    ids = np.frombuffer(b"".join(part for _, part in longest), "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids == [*tokenizer.encode(prose(5, 9000), add_special_tokens=False).ids, 2]


def test_words_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, draw = WordEncoder(vocabulary_path()), random.Random(1)
    pieces = list("ab'sé1٣ \n\t\x1c\x85　中!<|>😀  ") + ["<|endoftext|>", " the", "  "]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_stays_near_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, 50 + i % 97) for i in range(4000)]
    chosen = mixing.choose_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(chosen) == 4000 and chosen.copies.between(0, 3).all()
    for _, of_source in chosen.groupby("source", dropna=False):
        assert abs((of_source.copies * of_source["size"]).sum() - of_source.target.iloc[0]) <= 150


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([(1, "a", 900), (2, "b", 10), (3, None, 90)], "doc_id long, source string, size long")
    targets = {row["source"]: row["target"] for row in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 700.0, "b": 30.0, None: 270.0})


def test_pattern_spans_match_a_left_to_right_scan(spark):
    # made-up addresses and numbers
    text = "x a.b@c.de_f@g.hi 1.2.3.4.5.6.7.8 300.1.1.1 +1 (555) 010-9999; 4539 5787 6362 1486 é😀 9.9.9.9"
    row = pii.with_base_spans(spark.createDataFrame([(text,)], "text string")).first()
    found = [(span["kind"], text[span["start"] : span["end"]]) for span in row["base_spans"]]
    assert ("email", "a.b@c.de") in found and ("email", "_f@g.hi") in found
    assert [value for kind, value in found if kind == "ip"] == ["1.2.3.4", "5.6.7.8", "9.9.9.9"]
    assert ("card", "4539 5787 6362 1486") in found


def test_a_name_beside_one_address_is_generalised(spark):
    # made-up person and address
    rows = [(i, f"{prose(i, 12)} Zebulon writes from zeb@mail.example {prose(50 + i, 12)}") for i in range(8)]
    rows += [(100 + i, f"{prose(200 + i, 30)} writes from home") for i in range(60)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    cleaned = found.withColumn("clean", pii.without_spans()).where("doc_id < 8").collect()
    assert all("[TERM] writes from [EMAIL]" in row["clean"] for row in cleaned)


def test_a_name_in_a_constant_signature_is_generalised(spark):
    # made-up person, company and address
    signature = f"Zebulon Quill, director at home. {prose(999, 30)} zeb@mail.example"
    rows = [(i, f"{prose(i, 40)}\n{signature}") for i in range(8)]
    rows += [(100 + i, f"{prose(200 + i, 30)} the director writes from home {prose(999, 30)}") for i in range(60)]
    rows += [(200 + i, f"Quentin writes to one@mail.example {prose(7, 20)}") for i in range(9)]  # copies of one text
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    cleaned = {row["doc_id"]: row["clean"] for row in found.withColumn("clean", pii.without_spans()).collect()}
    assert all("[TERM] [TERM], director at home." in cleaned[i] for i in range(8))
    assert all("Quentin writes" in cleaned[200 + i] for i in range(9))


def test_sketches_merge_and_contain(spark):
    part, rest = prose(8, 600), prose(9, 4000)
    rows = spark.createDataFrame([(part, f"{part} {rest}", None)], "part string, whole string, none string")
    for name in ("part", "whole", "none"):
        rows = sketches.with_sketch(rows, name, f"{name}_sketch")
    row = rows.select(
        sketches.containment("part_sketch", "whole_sketch"), sketches.likeness("part_sketch", "whole_sketch"), F.size("none_sketch")
    ).first()
    assert row[0] == 1.0 and 0.08 < row[1] < 0.2 and row[2] == 0


def test_fingerprints_of_edited_texts(spark, data_dir):
    got = {row["doc_id"]: row["edited_sha256"] for row in jobs.fingerprint_documents(spark, f"{data_dir}/sf0.001").collect()}
    rows = sorted(map(tuple, spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()))
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc_id] == hashlib.sha256(edited.encode()).hexdigest()


@pytest.mark.parametrize("n_ids", [0, 1, 2, 150])
def test_every_document_meets_the_next_id(spark, n_ids):
    ids = [None, *(i * i - 50 for i in range(n_ids))][:n_ids]
    rows = [(i, f"{copy} of {i}") for i in ids for copy in range(1 + (i or 3) % 3)]
    linked = sketches.with_next_document(spark.createDataFrame(rows, "doc_id long, text string"))
    following = dict(zip(ids, ids[1:] + ids[:1]))
    got = sorted((row["text"], row["next"]["text"]) for row in linked.collect())
    assert got == sorted((text, f"0 of {following[i]}") for i, text in rows)


def test_quality_votes_agree_with_labels(spark, data_dir):
    judged = jobs.judge_quality(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    long_enough = judged.join(labels, "doc_id").where("not base_failed")
    assert long_enough.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    assert quality.measure_text("a b c a b c\n\n#\n#")[:5] == (8, 8, 2, 1, 6)


def test_main_text_keeps_the_article_only():
    page = (
        "<body><header><h1>Site name</h1></header><div class='cookie-notice'><p>We use cookies for all of our readers.</div>"
        "<div class=post><h2>Rivers &amp; rain</h2><p>Rain fell  on\nthe hills for three days.<ul><li>One</li></ul></div>"
        "<section id=comments><article><p>What a great article, thank you for it.</article></section><footer>&copy; us</footer>"
    )
    assert html.main_text(page) == "Rivers & rain\nRain fell on the hills for three days.\nOne"
    assert html.main_text(None) == html.main_text("<script>x</script>") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randint(1, 7)
        scores = [draw.randint(-9, 9) for _ in range(n)]
        ties = [(i - 1, i, draw.randint(0, 6)) for i in range(1, n)]

        def price(kept):
            wrong = sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k and s)
            return wrong + sum(c for a, b, c in ties if kept[a] != kept[b])

        best = min(price([bool(mask >> i & 1) for i in range(n)]) for mask in range(2**n))
        assert price(html.minimum_cut(scores, ties)) == best


def test_url_rules_and_mined_rules(spark):
    rows = [(i, f"https://x{i}.casino-win.example.org/en/{i}") for i in range(20)]
    rows += [(100 + i, f"http://WWW.site{i}.example.com/en/{i}") for i in range(200)]
    rows += [(1, "http://a.example.net/en/x"), (2, "http://b.net/q"), (3, None), (4, "no scheme"), (5, "http://c.org/fr/?q")]
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    verdicts = {row["url"]: (row["rule"], row["verdict"]) for row in judged}
    assert verdicts[rows[0][1]] == (None, "block") and verdicts[rows[30][1]] == (None, "allow")
    assert verdicts["http://a.example.net/en/x"] == ("example.net/en/", "allow")
    assert verdicts["http://b.net/q"] == ("net/", "block") and verdicts[None] == (None, "allow")


def test_small_unwanted_sites_are_blocked_in_a_large_table(spark):
    # made-up hosts
    rows = [(i, f"https://a{i}-casino-bonus.example.org/en/{i}") for i in range(12)]
    rows += [(20, "https://my-bonus.example.com/en/1"), (21, "https://warez.example.com/en/1")]
    rows += [(100 + i, f"http://site{i % 50}.example.{('org', 'com')[i % 2]}/en/{i}") for i in range(15000)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"))
    assert {row["page_id"] for row in judged.where("verdict = 'block'").collect()} == {*range(12), 20, 21}


def test_a_mined_combination_blocks_a_url_that_no_list_names(spark):
    # made-up pages: spam lies in one folder of one site; the folder and the site are clean elsewhere
    spam, clean = "<p>win ### cash $$$ now %%%</p>", "<style>a{width:9%}</style><p>plain words about the sea</p>"
    rows = [(i, f"https://blog.example.org/offers/{i}", spam if i else clean) for i in range(20)]
    rows += [(100 + i, f"https://blog.example.org/news/{i}", clean) for i in range(40)]
    rows += [(200 + i, f"https://shop.example.org/offers/{i}", clean) for i in range(40)]
    rows += [(300, "https://lone.example.com/a", spam), (301, None, None)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), html="html")
    assert {row["page_id"] for row in judged.where("verdict = 'block'").collect()} == set(range(20))


def test_preference_pairs_share_their_prompt_once(spark):
    # made-up chat turns
    chosen = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "why?"), (3, "assistant", "because")]
    rejected = [*chosen[:3], (3, "assistant", "no")]
    rows = [(1, side, *turn) for side, turns in (("chosen", chosen), ("rejected", rejected)) for turn in turns]
    rows += [rows[0], (2, "chosen", 0, None, None), (None, "chosen", 0, "user", "lost")]
    got = preferences.format_pairs(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string"))
    parts = sorted((r["pair_id"], r["part"], r["turn"], r["trained"]) for r in got.collect())
    assert parts == [
        (1, "chosen", 3, True), (1, "prompt", 0, False), (1, "prompt", 1, False), (1, "prompt", 2, False),
        (1, "rejected", 3, True), (2, "chosen", 0, False),
    ]


STAGES = [stages.keep_good, stages.keep_one_of_each, stages.generalise_personal_data, stages.mix_sources]


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_the_columns(spark, documents, stage):
    kept = stage(spark, documents, "")
    assert kept.columns == documents.columns and kept.count() <= 3 * documents.count()
    assert stage(spark, documents.limit(0), "").count() == 0


def test_one_row_of_each_class_stays(spark, documents):
    assert stages.keep_one_of_each(spark, documents, "").where("doc_id in (0, 1, 2, 11)").count() == 1


def test_empty_tables(spark, documents):
    nothing = documents.limit(0)
    assert substrings.remove_repeats(nothing).count() == 0
    assert stages.pack_sequences(spark, nothing, "").count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_stages_keep_columns_whose_names_clash_with_their_own(spark):
    """Invented documents with columns named like the stages' working columns, a null text and a repeated row."""
    words = [" ".join(f"word{n}x{k}" for k in range(60)) for n in range(6)]
    rows = [(n, text, "web", n, f"s{n}", "k", "r") for n, text in enumerate([*words, None, words[0] + " mail a@b.org"])]
    columns = "doc_id long, text string, source string, _id long, spans string, key string, row string"
    documents = spark.createDataFrame([*rows, rows[1]], columns)
    for stage in (stages.keep_good, stages.keep_one_of_each, stages.generalise_personal_data, stages.mix_sources):
        kept = stage(spark, documents, "")
        assert kept.columns == documents.columns
        assert all(r["_id"] == r["doc_id"] and r["spans"] == f"s{r['doc_id']}" for r in kept.collect())
    assert sorted(r["doc_id"] for r in stages.keep_one_of_each(spark, documents, "").collect()) == [0, 1, 2, 3, 4, 5, 6]
    cleaned = {r["doc_id"]: r["text"] for r in stages.generalise_personal_data(spark, documents, "").collect()}
    assert cleaned[7].endswith("mail [EMAIL]") and cleaned[6] == ""
