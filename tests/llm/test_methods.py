"""The per-row methods against plain versions; no Spark session needed."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wordtide.llm import bpe, packing, pages, quality
from wordtide.llm.batches import chunks


def test_packing_places_pieces_like_one_by_one_best_fit():
    rng = random.Random(5)
    lengths = [rng.choice([1, 2, 3, 5, 7, 7, 7, 11, 16, 20]) for _ in range(300)]
    runs = packing.best_fit(np.bincount(lengths, minlength=21), 20)
    room, placed = Counter(), 0
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length and room[r]]
        best = min(fits, default=20)
        if fits:
            room[best] -= 1
        room[best - length] += 1
    used = Counter()
    for i, (length, rank, each, first, _) in enumerate(runs):
        same_next = i + 1 < len(runs) and runs[i + 1][0] == length
        count = (runs[i + 1][1] if same_next else lengths.count(length)) - rank
        for k in range(count):
            used[first + k // each] += length
            placed += 1
    assert placed == len(lengths)
    assert Counter(20 - u for u in used.values()) == +room


def test_bpe_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    vocabulary, library = bpe.Vocabulary(path), Tokenizer.from_file(path)
    words = {w.encode(): vocabulary.encode_word(w) for w in ("the", "this", "then", "ten", "Then,")}
    encoder = bpe.Encoder(vocabulary, bpe.Lexicon(bpe.Lexicon.compile(words)))
    rng = random.Random(2)
    pool = ["the", "this", "then", "Then,", "thens", "'s", "<|endoftext|>", " ", "  ", "\n", "\x1c", "\xa0", *"aeTHß½ΣİǅﬁéÉ好_.123"]
    for _ in range(2000):
        text = "".join(rng.choice(pool) for _ in range(rng.randrange(12)))
        ids = library.encode(text, add_special_tokens=False).ids
        got = np.frombuffer(encoder.encode([text])[0], dtype="<u4")
        assert got.tolist() == ids, text
        assert vocabulary.decode(got) == library.decode(ids, skip_special_tokens=False)


def test_surface_counts_equal_plain_python():
    rng = random.Random(4)
    texts = ["", " \n ", "a", None] + ["".join(rng.choice(["ab", "é", "#", " ", "\n", "c d e ", "x\n"]) for _ in range(60)) for _ in range(80)]
    got = {name: [] for name in quality.MEASURES}
    for chunk in chunks(pa.array(texts), 300):
        for name, values in quality.measure(chunk).items():
            got[name] += values.tolist()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
        assert [got[name][i] for name in quality.MEASURES] == want, text


def test_main_text_of_a_page():
    model = pages.train_pages(pages.labelled_pages())
    # a made-up page with an unclosed tag, a script that holds markup and a character reference
    page = (
        "<body><nav><ul><li><a href='/'>Home</a></ul></nav><script>var t='</p>';</script><div class=ad>Buy now.</div>"
        "<article><h1>Tea &amp; milk</h1><p><b>First  line<br>goes on.<p>Second one.</article><footer>&copy; us</footer>"
    )
    assert pages.main_text(page, model) == "Tea & milk\n\nFirst line goes on.\n\nSecond one."
    assert pages.main_text("", model) == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        # made-up pages; lists, tables and quotations belong to an article
        ("<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Tea</h1><p>You need:</p><ul><li>Water<li>Leaves</ul><p>Wait.</p></article>",
         "Tea|You need:|Water|Leaves|Wait."),
        ("<article><h1>Cups</h1><table><tr><td>Small<td>Two</table><blockquote>Nice.</blockquote><ol><li>One<li>Two</ol></article>",
         "Cups|Small|Two|Nice.|One|Two"),
        ("<article><h1>Tea</h1><p>It is hot.</p></article><section id=\"comments\"><h2>Comments</h2><p>I like it very much, thank you.</p></section>",
         "Tea|It is hot."),
        ("<article><h1>Tea</h1><p class=\"a\"\">First one.</p><p>Second one.</p></article>", "Tea|First one.|Second one."),
        ("<article><h1>Tea</h1><p title=it's>First one.</p><p>It's the second.</p><p>Third's here.</p></article>", "Tea|First one.|It's the second.|Third's here."),
        ("<article><h1 title='a > b'>Tea</h1><p data-x = \"<p>\">One.</p><p title=\"open>Two.</p></article>", "Tea|One."),
    ],
)
def test_clauses_of_main_text(page, text):
    model = pages.train_pages(pages.labelled_pages())
    assert pages.main_text(f"<html><body>{page}<footer>All rights reserved.</footer></body></html>", model).split("\n\n") == text.split("|")


def test_long_tags_are_read_in_linear_time():
    model = pages.train_pages(pages.labelled_pages())
    # made-up junk: thousands of quotes and tags that never end
    for junk in ("<p " + "a='" * 50_000, "<p a=\"" * 20_000, "<" * 200_000, "<p " + "'" * 100_000 + "<p>x"):
        pages.main_text(junk, model)
