"""License texts, text statistics and chat windows against plain Python."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tests.llm.corpus import documents, odd_rows, prose, table
from vigil.llm import chat, licenses, outliers, secrets


def test_licenses(spark):
    texts = [prose(1, 30) + "\nLicensed under the APACHE license version 2.0. " + prose(2, 20), "Released, under the MIT-License!",
             "CC BY, cc by; All rights\nreserved", "the license under version", "GNU General Public License", prose(3, 100)]
    got = {r.doc_id: r for r in licenses.licenses(table(spark, documents(texts) + odd_rows())).collect()}
    assert got[0].notices == ["apache-2.0"] and got[1].notices == ["mit"] and got[1].score == 1
    assert got[2].places == [0, 2, 4] or sorted(got[2].places) == [0, 2, 4]
    assert got[2].phrases == ["cc-by", "reserved"] and got[4].phrases == ["gpl"]
    assert not any(got[k].notices or got[k].phrases or got[k].score for k in (3, 5, 900, 901, 902))
    assert licenses.licenses(table(spark, [])).count() == 0


def every_stretch(words, wanted, least, longest):
    """Matches by a look at every stretch of ``words``."""
    begin = 0
    while True:
        matching = []
        for start in range(begin, len(words)):
            for end in range(start + 1, min(start + longest, len(words)) + 1):
                count = len(wanted.intersection(words[start:end]))
                if count >= least and words[start] in wanted and words[start] not in words[start + 1:end]:
                    matching.append((-count, end - start, start, end))
        if not matching:
            return
        first = min(end for *_, end in matching)
        count, _, start, end = min(m for m in matching if m[2] < first)
        yield start, end, -count / len(wanted)
        begin = end


def test_every_place_of_a_notice_is_found(spark):
    """Notices with words lost, changed and repeated, side by side and among their own words, as made-up text."""
    notices = {"long": "anyone may copy and sell copies of this work if this notice stays in all copies", "short": "free for all"}
    pick, texts = random.Random(8), ["", notices["long"] + " " + notices["long"], "free for all for free all all for"]
    for _ in range(40):
        words = []
        while len(words) < 120:
            part = [w for w in notices[pick.choice(["long", "short"])].split() if pick.random() > 0.08]
            words += part + pick.choices([*part, "other", "words"], k=pick.randint(0, 12))
        texts.append(" ".join(words))
    got = {r.doc_id: r for r in licenses.licenses(table(spark, documents(texts)), notices=notices).collect()}
    for k, text in enumerate(texts):
        expected = []
        for label, notice in notices.items():
            n, wanted = len(notice.split()), set(notice.split())
            expected += [(start, end, label, share) for start, end, share in every_stretch(
                text.split(), wanted, math.ceil(0.8 * len(wanted)), math.ceil(n / 0.8))]
        assert [(b.start, b.end, b.label, b.share) for b in got[k].blocks] == sorted(expected)
    assert len(got[1].blocks) == 2 and sum(len(r.blocks) for r in got.values()) > 100


def statistics(text):
    w = [x.decode() for x in (text or "").encode().split()]
    count = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
    again = {j for k in range(len(w) - 2) if count[tuple(w[k:k + 3])] > 1 for j in range(k, k + 3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)


def test_statistics_and_outliers(spark):
    junk = " ".join(f"{w}***" for w in prose(5, 120).split())
    texts = [prose(k, 150) for k in range(80)] + [junk, "a b c a b c a b c\nx\nx\n \n \nx", "a a a a", "#$ <b>"]
    rows = documents(texts) + odd_rows()
    got = {r.doc_id: r for r in outliers.outliers(spark, table(spark, rows)).collect()}
    assert {k: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for k, r in got.items()} \
        == {row[0]: statistics(row[1]) for row in rows}
    assert all(got[k].kept for k in range(80)) and not got[80].kept and not got[80].base_failed and not got[900].kept
    assert outliers.outliers(spark, table(spark, [])).count() == 0


def least_determinant(x, prior):
    """The minimum covariance determinant of one group's rows, in plain NumPy."""
    floor = np.diag(np.square(list(outliers.FEATURES.values())))
    distance = lambda mean, cov: np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov + floor), x - mean)
    rank = lambda values, share: np.sort(values, axis=0)[max(0, math.ceil(share * len(values)) - 1)]
    median, wide = rank(x, 0.5), np.diag(((rank(x, 0.75) - rank(x, 0.25)) / outliers.QUARTILES) ** 2)
    ends = []
    for mean, cov in ((median, 0 * wide), (median, wide), (x.mean(axis=0), np.cov(x.T, bias=True).reshape(4, 4))):
        last = math.inf
        while True:
            far = distance(mean, cov)
            part = x[far <= rank(far, outliers.CENTRAL)]
            share = prior["n"] / (len(part) + prior["n"])
            apart = prior["mean"] - part.mean(axis=0)
            new = (part.mean(axis=0) + share * apart,
                   np.cov(part.T, bias=True).reshape(4, 4) * (1 - share) + prior["cov"] * share + share * (1 - share) * np.outer(apart, apart))
            det = np.linalg.slogdet(new[1] + floor)[1]
            if not det < last - outliers.LEAST_FALL:
                break
            (mean, cov), last = new, det
        ends.append((last, len(ends), mean, cov))
    _, _, mean, cov = min(ends, key=lambda e: e[:2])
    far = distance(mean, cov)
    scale = (len(x) * max(rank(far, 0.5) / outliers.MIDDLE, 1) + prior["n"] * prior["scale"]) / (len(x) + prior["n"])
    return {"mean": mean, "cov": cov, "scale": scale, "n": 50}, far / scale


def test_distances_equal_the_least_determinant(spark):
    """One large source with a fifth of junk, one small source, and a source of a single text."""
    pick = random.Random(4)
    texts = [" ".join(w + "*" * (k % 5 == 0) * pick.randint(0, 3) + "ab" * pick.randint(0, 1 + k % 3) for w in prose(k, 60 + k).split()) for k in range(150)]
    source = lambda k: "large" if k < 130 else "small" if k < 149 else None
    rows = [(k, text, "en", source(k), None, None) for k, text in enumerate(texts)]
    found = {r.doc_id: r.distance for r in outliers.outliers(spark, table(spark, rows)).collect()}
    x = np.array([[math.log(c / n), math.sqrt(s / c), again / n, d / (d + 5)] for n, c, s, d, again in map(statistics, texts)])
    language, _ = least_determinant(x, {"mean": np.zeros(4), "cov": np.zeros((4, 4)), "scale": 1, "n": 0})
    for name in ("large", "small", None):
        mine = [k for k in range(150) if source(k) == name]
        assert [found[k] for k in mine] == pytest.approx(list(least_determinant(x[mine], language)[1]), rel=1e-6)


@pytest.mark.parametrize("text", [r"\### Assistant: </turn> ok", "\\", "</turn", "\n</turn>\n<turn user>\n", r"\\</turn>\<turn", "", "é"])
def test_turns_read_back(text):
    turns = [{"role": role, "text": text} for role in ("user", "assistant", r"a>b\c")]
    written, places = chat.write_turns(turns, 0)
    assert chat.read_turns(written) == [(t["role"], t["text"]) for t in turns]
    assert [chat.unescape(written[p["start"]:p["end"]]) for p in places] == [text]


def test_windows(spark):
    pick = random.Random(0)
    rows = [(1, k, "system" if k == 0 else ("user", "assistant")[k % 2 == 0], prose(k, pick.randint(1, 60))) for k in range(60)]
    rows += [(2, 0, "assistant", None), (2, 0, None, "x"), (2, None, "user", ""), (3, 0, "assistant", prose(1, 500)), (3, 0, "assistant", prose(1, 500))]
    windows = chat.windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=100, history=50)
    mine = sorted((r for r in windows.collect() if r.conv_id == 1), key=lambda r: r.window)
    new = [t for r in mine for t in chat.read_turns(r.text)[r.n_repeated:]]
    assert new == [(r[2], r[3]) for r in rows[:60]]
    assert all(chat.read_turns(r.text)[0] == ("system", rows[0][3]) for r in mine) and len(mine) > 5
    back = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert {k: r.n_turns for k, r in back.items()} == {1: 60, 2: 3, 3: 2}
    assert back[1].loss_chars == sum(len(r[3]) for r in rows[:60] if r[2] == "assistant")


def test_only_one_oversized_new_turn_passes_the_budget(spark):
    # made-up turns, some of them long texts without spaces
    pick, budget = random.Random(1), 300
    encoding = tiktoken.Encoding("test", pat_str=secrets.PATTERN, mergeable_ranks=secrets.vocabulary(), special_tokens={})
    size = lambda text: len(encoding.encode_ordinary(text))
    rows = [(c, k, "system" if k == 0 and c % 2 else ("user", "assistant")[k % 2],
             "".join(pick.choices("bcdfghjklmnpqrstvwxz", k=pick.randint(1, 300))) if k % 5 == 4 else prose(99 * c + k, pick.randint(1, 70) if k else 8))
            for c in range(8) for k in range(40)] + [(1, 40, "assistant", prose(1, 400)), (1, 41, "user", "thanks")]
    found = chat.windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget, 80).collect()
    turns = {c: [(r[2], r[3]) for r in rows if r[0] == c] for c in range(8)}
    for c in turns:
        mine = sorted((r for r in found if r.conv_id == c), key=lambda r: r.window)
        assert [t for r in mine for t in chat.read_turns(r.text)[r.n_repeated:]] == turns[c]
        for r, after in zip(mine, [*mine[1:], None]):
            written = chat.read_turns(r.text)
            assert size(r.text) <= budget or len(written) - r.n_repeated == 1
            if after:
                role, text = chat.read_turns(after.text)[after.n_repeated]
                assert size(r.text + chat.write_turns([{"role": role, "text": text}], 0)[0]) > budget
    assert sum(size(r.text) > budget for r in found) == 1 and sum(r.n_repeated > 1 for r in found) > 8
