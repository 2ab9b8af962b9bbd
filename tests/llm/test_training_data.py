"""The training-data jobs on small made-up tables, against plain versions of what they promise."""

import hashlib
import io
import os
import random
import re
import zipfile
import zlib

import numpy as np
import pytest

from tillstream.llm import decontamination, line_templates, packing, quality, secrets, token_totals, top_scores, toxicity, web_archives
from tillstream.llm.zip_members import members
from tillstream.session import work_folder

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ser", "tun") for b in ("ra", "vel", "dis", "ponto", "quem", "zi")]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.choice("abc")) for _ in range(words))


def edited(text, *places):
    words = text.split(" ")
    for i in places:
        words[i] = "edited"
    return " ".join(words)


def documents(spark, rows):
    """doc_id and text, beside columns whose names the jobs use themselves."""
    rows = [(i, text, "en", f"src{i}" if i is not None else None, 0, "x", None) for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, node string, row string")


def odd_rows():
    one = prose(1)
    near = [(20 + i, edited(one, 12 * (i % 5))) for i in range(6)]
    return [(1, one), (1, one), (2, one.upper()), (3, edited(one, 3)), (4, edited(one, *range(0, 60, 6))), (5, None), (6, ""), (7, " \n "),
            (8, "two words"), (9, "Two  words"), (10, prose(2, 3000)), (None, prose(3)), *near]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_classifiers_learn_and_never_see_held_out_labels(spark):
    # Made-up texts: shouted marks stand for low quality, one odd word for toxicity.
    rows = [(i, prose(i) + (" WIN!! NOW!!" * 9 if i % 3 == 0 else "") + (" wretchling" if i % 4 == 1 else "")) for i in range(240)] + [(900, None), (901, "")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 1)) for i in range(240)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    for scores, truth, folds, held in ((quality.quality_scores, lambda i: i % 3 > 0, 5, 0), (toxicity.toxicity_scores, lambda i: i % 4 == 1, 4, 2)):
        found = scores(docs, labels).collect()
        assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held) for r in found)
        unseen = [r for r in found if r["held_out"] and r["doc_id"] < 900]
        assert np.mean([r["predicted"] == truth(r["doc_id"]) for r in unseen]) > 0.9


def test_best_matches_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).round(2).tolist()) for i in range(120)]
    rows += [(120, rows[3][1]), (121, None), (122, [float("nan")] * 8), (123, [None] * 8), (None, rows[0][1]), rows[5]]
    good = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in rows[:121]}
    want = set()
    for q in range(0, 121, 50):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {tuple(r) for r in top_scores.best_matches(vectors, "vec_id % 50 = 0").collect()} == want


def test_token_totals_follow_inserts_revisions_and_repeated_commits(spark):
    store = work_folder(spark, "totals-test")
    rows = lambda *r: spark.createDataFrame(r, "source string, lang string, text string, change int")
    first = token_totals.signed_counts(rows(("a", "en", "one two", 1), ("a", "en", None, 1), (None, None, "three", 1)), TOKENIZER, "v1")
    second = token_totals.signed_counts(rows(("a", "en", "one two", -1), ("a", "en", "one two two", 1), (None, None, "three", -1)), TOKENIZER, "v1")
    token_totals.commit_batch(first, store, 1)
    token_totals.commit_batch(second, store, 2)
    token_totals.commit_batch(second, store, 2)
    token_totals.commit_batch(first, store, 1)
    assert [tuple(r) for r in token_totals.totals(spark, store).collect()] == [("a", "en", "v1", 2, 11, 3)]
    assert token_totals.totals(spark, work_folder(spark, "totals-none")).count() == 0


def test_packing_keeps_every_token_in_gapless_sequences(spark):
    from tokenizers import Tokenizer

    rows = odd_rows() + [(40, "it's 12|3, <|endoftext|> naïve — “x”...  Ünder_score")]
    encode = Tokenizer.from_file(TOKENIZER).encode
    found = packing.packed_sequences(documents(spark, rows), TOKENIZER, capacity=128, with_ids=True).collect()
    want = sorted(tuple(encode(text or "", add_special_tokens=False).ids + [1]) for _, text in rows)
    whole, places = {}, {}
    for r in found:
        assert r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        whole.setdefault(r["doc_id"], []).append((r["start"], tuple(r["ids"])))
    assert sum(r["length"] for r in found) == sum(map(len, want))
    assert sum((part for _, part in sorted(whole[10])), ()) in want and sum((part for _, part in whole[40]), ()) in want
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 128


def test_patterns_are_optimal_where_pairs_fill_a_sequence():
    found = packing.patterns({60: 3, 40: 3, 100: 2, 30: 3, 10: 1}, 100)
    assert sum(times for times, _ in found) == 6
    assert all(sum(lengths) <= 100 for _, lengths in found)


def fewest(lengths, capacity):
    """The least number of sequences, by trying every place for every piece."""
    def place(i, rooms):
        if i == len(lengths):
            return len(rooms)
        options = [place(i + 1, rooms + (capacity - lengths[i],))]
        options += [place(i + 1, rooms[:k] + (room - lengths[i],) + rooms[k + 1:]) for k, room in enumerate(rooms) if room >= lengths[i]]
        return min(options)
    return place(0, ())


def test_dominance_never_costs_a_sequence():
    assert sum(times for times, _ in packing.patterns({80: 1, 70: 2, 33: 4}, 180)) == 2
    draw, missed = random.Random(5), 0
    for _ in range(300):
        lengths = [draw.randint(1, 20) for _ in range(draw.randint(1, 7))]
        best = fewest(lengths, 20)
        fixed, left = packing.reduced(packing.Counter(lengths), 20)
        assert sum(times for times, _ in fixed) + fewest(sorted(left.elements()), 20) == best
        found = packing.patterns(packing.Counter(lengths), 20)
        assert sorted(x for times, pattern in found for x in pattern * times) == sorted(lengths) and all(sum(pattern) <= 20 for _, pattern in found)
        missed += sum(times for times, _ in found) > best
    assert missed == 0


def test_recurring_lines_go_and_copies_stay(spark):
    note = "Shared under licence 2.{} of the house"
    own = {i: prose(i, 30) for i in range(5)}
    rows = [(i, f"{own[i]}\n{note.format(i)}\nend") for i in range(4)] + [(10 + k, own[4]) for k in range(5)] + [(20, None), (21, ""), (22, "\n\n")]
    found = line_templates.without_recurring_lines(documents(spark, rows))
    assert found.columns == documents(spark, rows).columns
    want = {**{i: own[i] for i in range(4)}, **{10 + k: own[4] for k in range(5)}, 20: None, 21: "", 22: "\n\n"}
    assert {r["doc_id"]: r["text"] for r in found.collect()} == want


def left_of(spark, texts):
    found = line_templates.without_recurring_lines(documents(spark, list(enumerate(texts)))).collect()
    return [text for _, text in sorted((r["doc_id"], r["text"]) for r in found)]


def test_a_shared_line_cannot_make_documents_copies(spark):
    # The line holds the first and the last word of each text in alphabetical order.
    own = [prose(100 + i, 30) for i in range(3)]
    notice = "!a note for ßß\nand for all others who may read this page some day"
    assert left_of(spark, [f"{text}\n{notice}" for text in own]) == own


def test_long_lines_go_from_two_documents_unless_these_are_copies(spark):
    own, passage = [prose(110 + i, 30) for i in range(3)], prose(120, 55)
    copies = [f"{own[2]}\n{edited(prose(121, 40), i)}\n{prose(122, 20)}" for i in (3, 20, 30)]
    alone = [edited(prose(123, 50), i) for i in (10, 30)]
    short = [f"{prose(124 + i, 30)}\ntwo of these" for i in range(2)]
    assert left_of(spark, [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", *copies, *alone, *short]) == [*own[:2], *copies, *alone, *short]


def test_lines_of_numbers_stay_unless_they_recur_as_they_are(spark):
    own = [prose(140 + i, 30) for i in range(4)]
    tables = [f"{i + 11} 4 19{i}8\n{512 + i}\nTotal {i}" for i in range(4)]
    texts = [f"{text}\n{rows}" for text, rows in zip(own, tables)]
    assert left_of(spark, texts) == texts
    assert left_of(spark, [f"{text}\n17 4 1998" for text in texts]) == texts


def test_a_leaf_holds_several_templates(spark):
    own = [prose(130 + i, 30) for i in range(46)]
    names = ["Ann", "Bo", "Cy"]
    notes = [f"This page was {rest}" for name in names for rest in (f"written by {name} for all our readers", f"last seen when {name} left the house")]
    others = [f"This page was {prose(200 + i, 7)}" for i in range(40)]
    texts = [f"{text}\n{line}" for text, line in zip(own, notes + others)]
    assert left_of(spark, texts) == own[:6] + texts[6:]


def test_secrets_are_placed_by_character_and_judged_by_owner(spark):
    # Made-up credentials.
    live, example = "Zq81" * 6, "Xy72" * 6
    rows = [(1, f"é𝄞 Password: 'abcdefgh1' token=short {live}"), (2, f"AKIA{'B2' * 8} {example}"), (3, example + " " + "0a" * 16), (4, None), (5, "secret=token:abcdefghij")]
    found = {r["doc_id"]: r for r in secrets.secret_spans(documents(spark, rows), "doc_id", "source").collect()}
    text = rows[0][1]
    assert found[1]["spans"] == f"assign:3:{text.index(chr(39), 14 + 1)},owned:{text.index(live)}:{len(text)}"
    assert (found[2]["spans"], found[2]["n_examples"]) == ("access:0:20", 1)
    assert found[3]["spans"] == "hex:25:57" and found[4]["spans"] == found[5]["spans"] == ""
    assert found[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_secrets_of_long_texts_equal_a_plain_scan(spark):
    # Made-up checksums and passwords, with and without commas between them.
    draw = random.Random(8)
    digest = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    words = [draw.choice([digest, lambda: "é𝄞", lambda: f"token = '{digest()[:9]}Z'", lambda: "plain"])() for _ in range(9000)]
    texts = [" ".join(words), ",\n".join(words), "\n".join(digest() for _ in range(100_000)), "x" * 50_000]
    found = {r["doc_id"]: r for r in secrets.secret_spans(documents(spark, list(enumerate(texts))), "doc_id", "source").collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(secrets.PATTERNS) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)).encode()).hexdigest()


def test_benchmark_items_are_found_in_near_copies(spark):
    item = prose(70, 40)
    rows = [(1, f"{prose(71)} {item} {prose(72)}"), (2, prose(73)), (3, f"{prose(74)} {edited(item, 0)}"), (4, item), (5, None), (6, ""), (7, item[:90])]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, prose(2))], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.contaminated(documents(spark, rows), items).collect()) == [(1, 7), (3, 7), (4, 7)]


def test_benchmark_items_are_found_down_to_the_least_similarity(spark):
    # One word changed in 40 leaves 31 of 36 shingles: a similarity of 31 / 41.
    rows = [(i, prose(1000 + i, 40)) for i in range(400)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    near = documents(spark, [(i, edited(text, 5 + i % 30)) for i, text in rows])
    found = decontamination.contaminated(near, items).collect()
    assert sorted((r["doc_id"], r["item_id"], round(r["similarity"], 3)) for r in found) == [(i, i, 0.756) for i, _ in rows]


def test_archives_give_back_every_page(spark):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a/\r\nx", page), (1, None, page), (2, "u", page), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archives.read_packages(web_archives.write_packages(pages, work_folder(spark, "archive-test"))).collect()
    got = {r["page_id"]: (r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"]).decode(), r["payload_bytes"]) for r in found}
    size = len(page.encode())
    assert got == {1: ("response", None, page, size), **{i: ("revisit", 1, None, size) for i in (2, 3, None)},
                   4: ("response", None, "", 0), **{i: ("response", None, "short", 5) for i in (5, 6)}}


def test_zip_directory_with_large_file_fields():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("é", b"second")
    assert [(m.name, file.getvalue()[m.offset:m.offset + m.size]) for m in members(file)] == [("a", b"first"), ("é", b"second")]
    with pytest.raises(ValueError):
        members(io.BytesIO(b"no archive"))
