import pytest

from vitrine.llm import repeats


def brute_force(rows, length=13):
    first, out = {}, {}
    for i, text in sorted(rows):
        w, gone = (text or "").split(), set()
        for a in range(len(w) - length + 1):
            if first.setdefault(tuple(w[a : a + length]), i) < i:
                gone |= set(range(a, a + length))
        out[i] = (len(w), len(gone), " ".join(x for a, x in enumerate(w) if a not in gone))
    return out


@pytest.mark.parametrize("group", [1000, 3])
def test_shared_passages_match_brute_force(docs, words, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    rows = []
    for i in range(40):
        own = words(80, i).split()
        own[20:20] = words(60, 900 + i % 3).split()[i % 7 : 60 - i % 5]
        rows.append((i, " ".join(own)))
    rows += [(50, rows[3][1]), (51, "a " * 40), (52, "a " * 30)]
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs(rows)).collect()}
    assert found == brute_force(rows)


def test_odd_rows(docs, odd_rows):
    found = {r.doc_id: (r.n_words, r.n_removed) for r in repeats.remove_repeats(docs(odd_rows)).collect()}
    assert found[1] == found[2] == found[3] == (0, 0) and found[5] == (1, 0)
    assert found[6] == (60_000, 0) and found[7] == (60_000, 60_000) and found[10] == (2, 0)
    assert repeats.remove_repeats(docs(odd_rows).limit(0)).count() == 0


@pytest.mark.parametrize("group", [1000, 1])
def test_rows_that_share_an_id_or_have_none(docs, words, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    text, other = words(40, 1), words(40, 2)
    rows = [(None, text), (None, text), (4, text), (4, text), (7, text), (7, other), (8, other), (9, None)]
    found = sorted(((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs(rows)).collect()))
    assert found == [(0, 0), (0, 0), (4, 0), (4, 0), (7, 40), (7, 40), (8, 40), (9, 0)]


def test_text_is_searched_for_shared_windows_once(docs, words):
    suspects = repeats.suspect_text(docs([(i, words(40, i % 3)) for i in range(9)]), 13)
    plan = repeats.repeated_windows(suspects, 13)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInArrow") == 1
    assert repeats.busy_reference_text(suspects, 13).isEmpty()
