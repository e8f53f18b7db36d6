"""Repeated passages, against looking up every unit of every document in turn."""

import pytest

from flowmetry.llm import substring_dedup
from flowmetry.sources.tables import read_table

from .samples import documents, odd_documents, prose


def story(seed, words):
    """Invented prose in sentences of twelve words."""
    return " ".join(prose(1000 * seed + i, 12) for i in range(0, words, 12))


PASSAGE = story(500, 60)


def shortened(spark, texts):
    return substring_dedup.remove_repeats(spark, documents(spark, texts)).orderBy("doc_id").collect()


def test_passage_inside_different_lines_goes_from_the_later_document(spark):
    texts = [f"{story(1, 50)} {PASSAGE} {story(2, 50)}", f"{story(3, 30)} {PASSAGE} {story(4, 30)}\nThe end is near."]
    first, second = shortened(spark, texts)
    assert first.text == texts[0] and not first.removed
    assert second.text == f"{story(3, 30)} {story(4, 30)}\nThe end is near."
    assert [texts[1][s.start : s.end] for s in second.removed] == [PASSAGE + " "]


def test_any_fifty_shared_words_are_found(spark):
    """Passages of 51 words that begin and end inside long sentences, made up for this test."""
    def plain(seed, words):
        return " ".join(prose(seed, words).replace(".", "").lower().split())

    passages = [plain(700 + i, 51) for i in range(40)]
    texts = [f"{plain(800 + 100 * copy + i, 45)} {p} {plain(850 + 100 * copy + i, 45)}." for copy in range(2) for i, p in enumerate(passages)]
    rows = shortened(spark, texts)
    assert [bool(r.removed) for r in rows] == [False] * 40 + [True] * 40
    assert all(texts[40 + i][s.start : s.end].strip() in p for i, p in enumerate(passages) for s in rows[40 + i].removed)


def test_passage_without_sentences_goes_but_for_its_edges(spark):
    plain = prose(501, 120).replace(".", "").replace("\n", "").lower()
    texts = [f"{prose(i, 40).replace('.', '').lower()} {plain} {prose(i + 9, 40).replace('.', '').lower()}" for i in (1, 2)]
    first, second = shortened(spark, texts)
    assert not first.removed
    (place,) = second.removed
    assert texts[1][place.start : place.end].strip() in plain and place.end - place.start > 0.5 * len(plain)


def test_short_shared_lines_stay(spark):
    notice = "We use a few cookies to make this site work for you."
    texts = [f"{prose(i, 80)}\n{notice}\n{prose(i + 50, 80)}" for i in range(5)]
    assert [r.text for r in shortened(spark, texts)] == texts


def test_passages_of_short_lines_and_of_unspaced_scripts(spark):
    verse = "\n".join(" ".join(prose(600, 60).replace("\n", " ").split()[i : i + 3]) for i in range(0, 60, 3))
    unspaced = "天地玄黄。宇宙洪荒日月盈昃。辰宿列张寒来暑往。秋收冬藏闰余成岁。律吕调阳云腾致雨。露结为霜金生丽水。"
    rows = shortened(spark, [f"{story(1, 30)}\n{verse}", f"{story(2, 30)}\n{verse.upper()}", unspaced, f"{story(3, 30)}\n{unspaced}", "h\n" * 300])
    assert [bool(r.removed) for r in rows] == [False, True, False, True, True]
    assert rows[1].text == f"{story(2, 30)}\n" and rows[3].text == f"{story(3, 30)}\n"
    assert "h" in rows[4].text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_looking_up_units_in_turn(spark, data_root, folder):
    docs = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text").collect()}
    seen, seen_runs, expected = set(), set(), {}
    for doc_id in sorted(docs):
        text = docs[doc_id] or ""
        runs = substring_dedup.word_runs(text, 40)
        shared = {i for code, start, end in runs if code in seen_runs for i in range(start, end)}
        run, gone = [], set(shared)
        for start, end, words in [*substring_dedup.units(text), (None, None, None)]:
            if words and tuple(words) in seen:
                run.append((start, end, len(words)))
                continue
            if run and (sum(n for *_, n in run) >= 40 or not shared.isdisjoint(range(run[0][0] - 1, run[-1][1] + 1))):
                gone |= {i for start, end, _ in run for i in range(start, end)}
            run = []
            seen.add(tuple(words or ()))
        seen_runs |= {code for code, *_ in runs}
        expected[doc_id] = gone
    found = {r.doc_id: r for r in substring_dedup.repeated_passages_removed(spark, f"{data_root}/{folder}").collect()}
    assert {i: {k for s in r.removed for k in range(s.start, s.end)} for i, r in found.items()} == expected
    assert all(r.text == (None if docs[i] is None else "".join(c for k, c in enumerate(docs[i]) if k not in expected[i])) for i, r in found.items())
    assert sum(map(bool, expected.values())) > 50


def test_documents_with_long_shared_passages_are_found(spark, data_root):
    """Any 60 words in a row that an earlier document has, whatever the units."""
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").where("text is not null").orderBy("doc_id").collect()
    seen, shares = set(), {}
    for doc in docs:
        words = doc.text.split()
        windows = {tuple(words[i : i + 60]) for i in range(len(words) - 59)}
        shares[doc.doc_id] = bool(windows & seen)
        seen |= windows
    found = {r.doc_id: r.n_removed > 0 for r in substring_dedup.repeated_passages_removed(spark, f"{data_root}/sf0.01").collect()}
    caught = [found[i] for i, shared in shares.items() if shared]
    others = [not found[i] for i, shared in shares.items() if not shared]
    assert sum(caught) >= 0.95 * len(caught) and sum(others) >= 0.95 * len(others)


def test_rows_that_repeat_lose_the_same(spark):
    docs = documents(spark, [PASSAGE, f"{PASSAGE} {prose(7, 40)}"])
    rows = substring_dedup.remove_repeats(spark, docs.union(docs.where("doc_id = 1"))).where("doc_id = 1").collect()
    assert len(rows) == 2 and len({r.text for r in rows}) == 1 and rows[0].removed
    assert substring_dedup.remove_repeats(spark, odd_documents(spark)).count() == odd_documents(spark).count()
