from tabseg.llm.parts import cut_texts


def test_long_texts_are_cut_where_asked():
    text = "some words, " * 20 + "a piece without an end " * 9 + "! and" + "x" * 70
    lists = list(cut_texts([("a", text), ("b", None), ("c", "short"), ("d", "")], 50, ",!"))
    parts = [p for parts in lists for p in parts]
    assert "".join(p.text for p in parts if p.key == "a") == text
    assert max(len(p.text) for p in parts) == 209 and len(lists) == 5
    assert all((p.text[-1] in ",!") != p.last for p in parts if p.key == "a")
    assert [p.key for p in parts if p.last] == ["a", "b", "c", "d"]
    at = 0
    for p in parts[:-3]:
        assert p.before == text[max(at - 8, 0):at]
        at += len(p.text)
