"""Corpus operators against brute-force versions, round trips and held-out labels, on small odd rows.

All texts, numbers, names and addresses are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from featurelab.llm import (kd_shards, language, licence_texts, licences, mixture, pseudonyms, quality_votes, simhash,
                            templates, url_filter, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, id long"


def documents(spark, texts):
    """Documents with columns whose names operators might use themselves."""
    rows = [(i, t, ("en", "de", None)[i % 3], (None, "a", "a", "b")[i % 4], len(t or ""), "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + "."
    plain = [say(rng.randint(20, 300)) for _ in range(40)]
    odd = [None, "", " \n\t ", "one", "Two words", "ÄÖ ß x é\n\né\n é ", "again and again " * 70, say(20_000), "a\x0bb\rc"]
    return plain + odd + plain[:5] + [plain[0] + " end", plain[1].upper()]


def test_quality_measures_equal_a_plain_count(spark, texts):
    got = {r["doc_id"]: r for r in quality_votes.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        w = WORD.findall(text)
        grams = list(zip(w, w[1:], w[2:]))
        often = Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)), i
        assert 0 <= got[i]["p_good"] <= 1


def test_votes_tell_bad_documents_from_good_ones(spark, texts):
    good = [t for t in texts[:40]] * 3
    bad = ["buy$$$ now### the%%% best&&& " * 30 + str(i) for i in range(20)]
    judged = quality_votes.judge(documents(spark, good + bad)).collect()
    assert all((r["p_good"] >= 0.5) == (r["doc_id"] < len(good)) for r in judged)


def test_votes_hold_when_most_documents_are_bad(spark, texts):
    bad = ["buy$$$ now### the%%% best&&& " * 30 + str(i) for i in range(160)]
    judged = quality_votes.judge(documents(spark, texts[:40] + bad)).collect()
    assert all((r["p_good"] >= 0.5) == (r["doc_id"] < 40) for r in judged)
    votes = spark.createDataFrame([([1] * 10,)] * 90 + [([0] * 10,)] * 10, "votes array<int>")
    assert quality_votes.fit_votes(votes, quality_votes.default_rules()).prior < 0.25


def test_simhash_groups_equal_brute_force(spark, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    prints = []
    for text in texts:
        w = WORD.findall((text or "").translate(lower))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows} == dict(enumerate(zip(prints, group)))


def test_spanning_links_keep_all_connections():
    rng = np.random.default_rng(2)
    for density in (0.02, 0.1, 0.9):
        near = rng.random((30, 40)) < density
        kept = np.zeros_like(near)
        for r, c in simhash.spanning_links(near):
            assert near[r, c]
            kept[r, c] = True
        assert kept.sum() < 70

        def reach(m):
            both = np.eye(70, dtype=bool)
            both[:30, 30:], both[30:, :30] = m, m.T
            for _ in range(7):
                both = (both.astype(int) @ both.astype(int)) > 0
            return both

        assert (reach(near) == reach(kept)).all()


def test_changed_questions_are_found_and_inconsistent_ones_are_not(spark):
    item = "On Monday the baker Robert sold 12 loaves for 30 dollars and then Robert baked 12 more loaves before the shop closed"
    item_again = item.replace("Robert", "Maria").replace("12", "45")
    torn = item.replace("Robert baked 12", "Maria baked 77")
    mixed = "On Sunday the baker Maria sold 7 loaves for 8 dollars and then Paula baked 9 more loaves while the shop burned"
    docs = documents(spark, [item, "So it was said: " + item_again.lower(), torn, None, "", mixed,
                             "nothing of the kind is told here, only some other words about loaves",
                             "So it was said: " + item_again.lower().replace("maria", "Maria").replace("monday", "Monday")])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r["n_changed"] for r in templates.find_leaks(docs, bench).collect()}
    assert found[0] == 0 and found[7] == 2 and {0, 2, 7} <= set(found) <= {0, 1, 2, 7}
    assert templates.find_leaks(docs.limit(0), bench).count() == 0
    assert templates.find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_as_lines(spark):
    texts = ["Quiz:\n  Who was FIRST? \nNobody knows.", "They asked who was first in the race.", None, "who was first"]
    assert leaked(spark, "Who was first?", texts) == [True, False, False, True]
    docs = documents(spark, texts).withColumn("key", F.lit(1)).withColumn("item", F.lit("x"))
    bench = spark.createDataFrame([(1, "Who was first?"), (2, " ".join(map(str, range(20))))], "item_id long, text string")
    assert templates.find_leaks(docs, bench).count() == 2


def leaked(spark, item, texts):
    """Which of the texts hold the item."""
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"] for r in templates.find_leaks(documents(spark, texts), bench).collect()}
    return [i in found for i in range(len(texts))]


def test_one_changed_detail_does_not_hide_a_copy(spark):
    item = "On Monday the baker Robert sold 12 loaves for 30 dollars and then Robert baked 12 more loaves before the shop closed"
    merged = item.replace("12", "4").replace("30", "4")
    assert leaked(spark, item, [item.replace("baked 12", "baked 13"), merged]) == [True, True]


def test_copies_in_other_case_and_with_other_names_are_found(spark):
    item = "On Monday the baker Robert sold 12 loaves for 30 dollars and then Robert baked 12 more loaves before the shop closed"
    assert leaked(spark, item, [item.lower(), item.upper()]) == [True, True]
    item = "Tom has 3 apples. Tom buys 5 more apples. How many apples does Tom have now?"
    other = "Eggs has 3 apples. Ham buys 5 more apples. Why many apples does Jam have now?"
    assert leaked(spark, item, [item.replace("Tom", "Anna").replace("3", "8"), other]) == [True, False]
    assert leaked(spark, "Adam, Berta, Carl, Dora, Emil, Frida, Gustav, Hanna", ["Then Rosa, Sven, Tina, Udo, Vera, Willi, Xaver, Yvonne"]) == [False]


def test_copies_with_added_words_and_long_quotes_are_found(spark):
    words = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ne") for b in ("dar", "fin", "gol", "hup", "jat", "kem", "lor", "mip", "nus", "pra")]
    say = lambda w: " ".join(w)
    assert leaked(spark, say(words[:30]), [say(words[:15] + ["added"] + words[15:30]), say(words[:10])]) == [True, False]
    assert leaked(spark, say(words), ["so " + say(words[20:39]) + " end", say(words[20:33]), say(words[20:32])]) == [True, True, False]


def test_licence_texts_are_found_in_other_spelling(spark):
    name, text = licence_texts.TEXTS[0]
    other = "Copyright (c) 2020 A. Person\n\n" + text.upper().replace(",", " ,").replace("LICENSE", "LICENCE")
    docs = documents(spark, [other, text.replace("free of charge", "for a fee"), "Hello.\nReleased under the MIT License", None, ""])
    got = {r["doc_id"]: r for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert [got[i]["licence"] for i in range(5)] == [name, None, None, None, None]
    assert got[2]["notices"] == ["MIT"] and got[3]["digest"] is None and got[3]["notices"] == []


def test_usual_notices_are_known(spark):
    cases = {"This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details": ["MIT"], "This project is licensed under the MIT License.": ["MIT"],
             "// SPDX-License-Identifier: MIT": ["MIT"], "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
             'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"], "License: BSD-3-Clause": ["BSD-3-Clause"],
             "The software is distributed under the terms of the GNU General Public License v3.0": ["GPL-3.0-only"],
             "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "I got my driving licence under the old rules.": [], "MIT License": []}
    docs = documents(spark, [f"Some words.\n{line}\nMore words." for line in cases])
    got = {r["doc_id"]: r["notices"] for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_long_licences_and_other_titles_are_known(spark):
    short, long = dict(reversed(licence_texts.TEXTS[:7])), dict(reversed(licence_texts.long_texts()))
    mit = short["MIT"].removeprefix("MIT License")
    cases = [("MIT", mit), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n" + mit), ("ISC", "ISC License\n\n" + short["ISC"]),
             ("BSD-3-Clause", "BSD 3-Clause License\n\n" + short["BSD-3-Clause"]), ("BSD-2-Clause", "The 2-Clause BSD License\n" + short["BSD-2-Clause"]),
             ("Apache-2.0", long["Apache-2.0"].split("END OF TERMS")[0]), (None, "MIT License\n\nSome other text."), (None, "Apache License")]
    cases += list(long.items())
    docs = documents(spark, [text for _, text in cases])
    got = {r["doc_id"]: r["licence"] for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert [got[i] for i in range(len(cases))] == [name for name, _ in cases]
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"} <= set(long)


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, texts):
    docs = documents(spark, [t for t in texts if len(t or "") < 5000] * 8)
    rows = kd_shards.shard_documents(docs, shards=5).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert len(rows) == docs.count() and set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) < 3 * max(r["size"] for r in rows)
    for shard in sizes:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert kd_shards.shard_documents(docs.limit(0), shards=5).count() == 0


def test_archives_round_trip_with_magic_in_payloads(spark, tmp_path):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    bodies = ["<p>é</p>", None, "", fake, "x" + fake + "WARC/1.0\r\n" + fake, "WARC/1.0\r\n", "<p>é</p>", "last\r\n\r\n"] * 2
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string").coalesce(2)
    warc.write_archives(pages, f"{tmp_path}/warc")
    got = {int(r["record_id"]): r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    first = {}
    for i, body in enumerate(bodies):
        payload = (body or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        home = first.setdefault(digest, i)
        assert (got[i]["payload_bytes"], got[i]["payload_digest"], got[i]["stated_digest"]) == (len(payload), digest, digest)
        assert got[i]["refers_to"] == (None if home == i else str(home))
    assert len(got) == len(bodies)


def test_mix_meets_targets_and_rebuilds_texts(spark, texts):
    docs = documents(spark, texts)
    mixed, members = mixture.mix(docs, block_words=16)
    size = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    taken, targets = Counter(), {}
    for r in mixture.taken_pieces(mixed).collect():
        taken[r["id"]] += r["n_words"]
    by_source = Counter()
    for r in members.collect():
        assert r["size"] == size[r["id"]] and taken[r["id"]] <= 2 * r["size"]
        targets[r["source"]] = r["target"]
        by_source[r["source"]] += taken[r["id"]]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(by_source[s] - t) <= 32 for s, t in targets.items())
    assert mixed.groupBy("out_shard", "slot").count().where("count > 1").count() == 0
    rebuilt = mixture.mixed_documents(docs, mixed)
    assert rebuilt.columns == docs.columns
    words = Counter()
    for r in rebuilt.collect():
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
        assert len(WORD.findall(r["text"])) < size[r["doc_id"]] or r["text"] == texts[r["doc_id"]]
    assert words == taken


def test_languages_of_unseen_texts(spark):
    stems = {"en": "th er ing ou ly", "de": "sch ei ung ch ü", "fr": "eau eux tion é oi"}
    rng = random.Random(1)
    say = lambda k: " ".join("".join(rng.choices(stems[k].split(), k=3)) for _ in range(12))
    rows = [(i, say(k), k) for i, k in enumerate(["en", "de", "fr"] * 60)] + [(900, None, "en"), (901, "12 34 ½ ² !?", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 120"))
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert sum(got[i]["lang_pred"] == k for i, _, k in rows[120:180]) >= 57
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and all(0 <= r["score"] <= 1 for r in got.values())


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rows = [(i, f"word{i % 50} plain text here", "aa") for i in range(2000)] + [(5000 + i, "zyx wvu tsr", "zz") for i in range(3)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_docs=100)
    assert model.languages == ["aa", "zz"] and model.predict("zyx wvu")[0] == "zz"


def test_url_model_on_other_urls(spark):
    """Made-up URLs, written after the training table was final. Few words are shared, so some unwanted sites are missed."""
    unwanted = """
royal-flush-room.example/freeroll bingo-bonanza.example/tickets cialis-discount.example/checkout nude-webcam.example/chat
banner-exchange.example/serve.js clicktracker.example/r double-your-bitcoin.example/start instant-loans.example/approved replica-handbags.example/gucci
serial-keys.example/photoshop warez-download.example/movies lose-weight-fast.example/tea prize-claim.example/iphone link-exchange.example/submit
slot-machines.example/jackpots www.bet-football.example/odds escort-girls.example/city m.onlinecasino.example/de/8 spam-mailer.example/bulk ads4you.example/popup
""".split()
    ordinary = """
www.fire-department.example/safety/smoke-alarms sdk.robotics.example/guide/motors bread-and-jam.example/marmalade shop.climbing.example/ropes
www.optician-jones.example/eye-test scouts.example/events/summer-camp code.example/project/issues/17 evening-post.example/business/markets/99
botany.institute.example/herbarium/7 steam-engines.example/gallery schreinerei-koch.example/de/moebel fromagerie.example/fr/chevre
www.pension-fund.example/statements ski-report.example/snow/today blog.peter.example/2020/11/new-bike lexicon.example/Volcano
forum.sewing.example/t/zip-repair/310 guesthouse-rosa.example/es/habitaciones brandermill.example/en/71 zelvanor.example/fr/12
""".split()
    pages = spark.createDataFrame([(f"https://{u}", kind) for kind, urls in (("block", unwanted), ("allow", ordinary)) for u in urls],
                                  "url string, kind string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages, rules, url_filter.fit_url_model(url_filter.labelled_urls(spark))).collect()
    wrong = [r["url"] for r in judged if r["verdict"] != r["kind"]]
    assert len(judged) == 40 and len(wrong) <= 9 and not {u.removeprefix("https://") for u in wrong} & set(ordinary), wrong


def test_url_rules_and_model(spark):
    urls = ["https://Shop.Example.com/en/1?q=/x#y", "http://www.example.com/en/2", "http://example.com", "ftp://b.net/es/x", None,
            "no scheme", "https://mega-casino-slots.example/bonus", "https://village-library.example/books", "http://a.net/fr"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/es/", "block")], "host string, path string, verdict string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, url_filter.fit_url_model(url_filter.labelled_urls(spark))).collect()}
    assert [got[i]["rule"] for i in range(9)] == ["example.com/en/", "www.example.com/en/", None, "net/es/"] + [None] * 5
    assert (got[0]["host"], got[0]["path"], got[4]["host"], got[5]["path"]) == ("shop.example.com", "/en/1", "", "")
    assert [got[i]["verdict"] for i in (0, 1, 3, 4, 6, 7)] == ["block", "allow", "block", "allow", "block", "allow"]


def test_pseudonyms_keep_formats_and_links(spark):
    values = ["4111 1111 1111 1111", "4111111111111111", "10.20.30.40", "2019-02-28", "31.12.1999", "13/05/2001", "078-05-1120",
              "+1 (212) 555-0187", "jo.doe7@mail.example", "GB82 WEST 1234 5698 7654 32"]
    kept = ["4111111111111112", "999.1.1.1", "2019-02-30", "3.14159", "12345"]
    text = "; ".join(values + kept)
    got = [r["text"] for r in pseudonyms.pseudonymise(documents(spark, [text, "x " + text, None, ""]), b"key").orderBy("doc_id").collect()]
    new = got[0].split("; ")
    shape = lambda s: re.sub("[a-z]", "a", re.sub(r"\d", "9", s))
    assert new[len(values):] == kept and got[1] == "x " + got[0] and got[2:] == [None, ""]
    for old, value in zip(values, new):
        assert value != old and (shape(value) == shape(old) or old.count(".") == 3)
    assert new[0].replace(" ", "") == new[1]
    again = [pseudonyms.replace_values(v, pseudonyms.Permutation(b"other"))[1] for v in new[:len(values)]]
    assert again == [1] * len(values)


def test_equal_values_in_other_notation_share_a_pseudonym():
    """All numbers are made up."""
    new = lambda value: pseudonyms.replace_values(value, pseudonyms.Permutation(b"key"))[0]
    digits = lambda value: re.sub(r"\D", "", value)
    american = [new(v) for v in ("+1 (212) 555-0187", "+12125550187", "212-555-0187", "(212) 555-0187")]
    assert len({digits(v)[-10:] for v in american}) == 1 and all(digits(v)[0] == "1" for v in american[:2])
    british = [new(v) for v in ("+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958")]
    assert len({digits(v.replace("(0)", "")) for v in british}) == 1 and british[0].startswith("+44 ") and "(0)" in british[2]
    assert new("+49 30 1234567") != "+49 30 1234567" and new("+353 1 234 5678").startswith("+353 ")
    for year, month, day in ((2019, 2, 28), (2019, 3, 4), (1999, 12, 13)):
        y, m, d = map(int, new(f"{year}-{month:02}-{day:02}").split("-"))
        assert new(f"{day:02}.{month:02}.{year}") == f"{d:02}.{m:02}.{y}" and new(f"{month:02}/{day:02}/{year}") == f"{m:02}/{d:02}/{y}"
        if day > 12:
            assert new(f"{day}/{month:02}/{year}") == f"{d}/{m:02}/{y}"
    moved = [new(f"2021-{m:02}-{d:02}") for m in range(1, 13) for d in range(1, 29)]
    assert len(set(moved)) == len(moved)


def test_permutation_has_an_inverse_and_no_fixed_point():
    p = pseudonyms.Permutation(b"k")
    for size in (2, 3, 10, 97):
        moved = [p.move("n", x, size) for x in range(size)]
        assert sorted(moved) == list(range(size)) and all(x != y for x, y in enumerate(moved))
        assert [p.back("n", y, size) for y in moved] == list(range(size))


def test_index_permutation(spark):
    for size in (1, 2, 5, 50):
        df = spark.range(size).select(mixture.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(1)).alias("x"))
        assert sorted(r["x"] for r in df.collect()) == list(range(size))


def test_empty_tables(spark):
    none = documents(spark, [])
    assert quality_votes.judge(none).count() == 0 and simhash.near_duplicate_groups(none).count() == 0
    assert mixture.mix(none)[0].count() == 0 and licences.find_licences(none, licences.known_licences(spark)).count() == 0
    assert language.identify(none, language.fit_language_model(none)).count() == 0
