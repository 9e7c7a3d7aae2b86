"""Main text of web pages: a linear-chain conditional random field over the page's text blocks.

A page is read as a sequence of leaf blocks, each with the elements around it. The model
weighs what those elements are and are called, and how the block's text looks, and lets
neighbouring blocks support each other. Viterbi decoding picks the likeliest run of labels.

The labelled pages come from the pages themselves: where a page marks up its article, the
blocks inside are main text. Copies of these pages with the telling elements renamed, and
with furniture of known kinds put in, teach the model to do without such markup. Lists,
tables, quotes and code put into their articles teach it that these belong to the text there,
and adverts between the paragraphs that those do not.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.workers import ship_package
from payrecon.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                  "option": {"option"}}

STRETCH = 200  # blocks

# What surrounds an article: element, and the words that its class or id is made of.
FURNITURE = [
    ("nav", "menu"), ("div", "nav navigation"), ("ul", "menu"), ("div", "breadcrumb"), ("header", "header"), ("div", "header top masthead"),
    ("footer", "footer"), ("div", "footer bottom copyright"), ("aside", "sidebar"), ("div", "sidebar widget"), ("aside", "related"),
    ("div", "related more recommended"), ("div", "cookie notice consent"), ("div", "banner notice"), ("div", "popup modal overlay"),
    ("div", "ad"), ("div", "ads advert advertisement"), ("div", "sponsored promo"), ("form", ""), ("form", "search newsletter subscribe"),
    ("div", "form login signup"), ("div", "comment"), ("section", "comments comment list"), ("ol", "comments replies reply"), ("div", "disqus discussion"),
    ("div", "share social"), ("div", "tags meta pagination"),
]
# Furniture that also stands between the paragraphs of an article.
INTRUSIONS = [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"), ("aside", "promo"), ("div", "sponsored"), ("div", "banner"), ("div", "newsletter"),
              ("div", "related"), ("div", "share"), ("aside", ""), ("form", "")]
ARTICLE_NAMES = [("div", "content"), ("div", "post entry"), ("div", "article body text"), ("div", "main"), ("section", ""), ("div", ""), ("main", ""), ("article", "post")]

# What an article may hold besides paragraphs: the elements around each block, and how many blocks come in a row.
ARTICLE_PARTS = [
    (("ul", "li"), 6), (("ol", "li"), 6), (("table", "tr", "td"), 12), (("table", "tbody", "tr", "td"), 12), (("table", "thead", "tr", "th"), 4),
    (("pre",), 1), (("blockquote",), 1), (("blockquote", "p"), 2), (("figure", "figcaption"), 1), (("dl", "dt"), 3), (("dl", "dd"), 3),
    (("h2",), 1), (("h3",), 1), (("div",), 2), (("div", "p"), 3), (("section", "p"), 3), (("ul", "li", "p"), 3), (("details", "summary"), 1),
]
# A page to learn from where no page marks up its article. Its words are made up.
PLAIN_PAGE = ("<html><body><nav><ul><li><a href='/'>Hela</a></li><li><a href='/b'>Norut</a></li></ul></nav><article><h1>Vano seri tal</h1>"
              + "<p>Seri velan to mira, sonder ilu vana pelor. Tarin velo sumi ranat, ilo serin datu mel vorasi.</p>" * 4
              + "</article><aside><p>Miro sel: vana tolu</p></aside><footer><p>&copy; Sel Vana</p></footer></body></html>")


@dataclass
class Block:
    text: str
    path: tuple[tuple[str, str], ...]  # elements around it: tag, and class, id and role
    linked: int = 0  # characters inside links


def page_blocks(page: str) -> list[Block]:
    """The page's leaf blocks with text, in page order.

    Broken markup is read as far as it goes: an element that is never closed lasts to the
    end of its parent, and a ``<`` that opens no tag is text.
    """
    blocks: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, tuple(p for p in path if p[0] not in INLINE), min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            if any(tag == "a" for tag, _ in path):
                linked += len(text.strip())

    at = 0
    while found := MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
        else:
            flush()
        if found["close"]:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == tag:
                    del path[i:]
                    break
                if tag in INLINE and path[i][0] not in INLINE:
                    break
            continue
        if tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID or found["attributes"].endswith("/") and tag not in {"p", "div", "a"}:
            continue
        if tag not in INLINE:
            while path and path[-1][0] in INLINE:
                path.pop()
        if path and path[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
            path.pop()
        path.append((tag, " ".join(" ".join(x) for x in NAMED.findall(found["attributes"]))))
    add(page[at:])
    flush()
    return blocks


def path_features(path: tuple[tuple[str, str], ...]) -> set[str]:
    words = {w.lower() for _, names in path for w in NAME_PARTS.findall(names)}
    words |= {w.removesuffix("s") for w in words}
    return {f"in:{tag}" for tag, _ in path if tag not in {"html", "body"}} | {f"named:{w}" for w in words} | {f"leaf:{path[-1][0] if path else ''}"}


def text_features(block: Block) -> list[str]:
    n = len(block.text)
    return [f"length:{min(n.bit_length(), 10)}", f"links:{4 * block.linked // n}", f"ends:{block.text[-1] in '.!?:;…»”\"'}",
            f"mark:{block.text[0] if block.text[0] in '©®|•»' else ''}", "any"]


@dataclass
class BlockModel:
    """Weights of features for "main text", and of pairs of neighbouring labels."""

    weights: dict[str, float]
    moves: list[list[float]]
    known: dict[tuple, float] = field(default_factory=dict)

    def score(self, block: Block) -> float:
        path = self.known.get(block.path)
        if path is None:
            if len(self.known) > 50_000:
                self.known.clear()
            path = self.known[block.path] = sum(self.weights.get(f, 0.0) for f in path_features(block.path))
        return path + sum(self.weights.get(f, 0.0) for f in text_features(block))

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        best, back = (0.0, 0.0), []
        for i, block in enumerate(blocks):
            into = [max((best[a] + (self.moves[a][b] if i else 0.0), a) for a in (0, 1)) for b in (0, 1)]
            back.append((into[0][1], into[1][1]))
            best = into[0][0], into[1][0] + self.score(block)
        label, labels = int(best[1] > best[0]), []
        for step in reversed(back):
            labels.append(bool(label))
            label = step[label]
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 250, decay: float = 1e-5) -> BlockModel:
    """Fit the field by gradient ascent on the likelihood of the pages' labels. Long pages count in stretches."""
    pages = [(blocks[i:i + STRETCH], labels[i:i + STRETCH]) for blocks, labels in pages for i in range(0, len(blocks), STRETCH)]
    features = [(*path_features(b.path), *text_features(b)) for blocks, _ in pages for b in blocks]
    names = sorted(set().union(*features))
    index = {f: i for i, f in enumerate(names)}
    sizes = np.fromiter(map(len, features), int, len(features))
    active, begin = np.array([index[own] for of in features for own in of]), np.cumsum(sizes) - sizes
    longest = max(len(b) for b, _ in pages)
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for p, (blocks, labels) in enumerate(pages):
        real[p, :len(blocks)], y[p, :len(blocks)] = True, labels
    w, moves = np.zeros(len(names)), np.zeros((2, 2))
    speed_w, speed_m, n = np.zeros_like(w), np.zeros_like(moves), real.sum()
    pairs = real[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        score = np.zeros((*y.shape, 2))
        score[real, 1] = np.add.reduceat(w[active], begin)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1])
        for t in range(longest - 2, -1, -1):
            after = score[:, t + 1] + behind[:, t + 1]
            step = np.logaddexp(moves[:, 0] + after[:, :1], moves[:, 1] + after[:, 1:])
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = np.logaddexp(*np.moveaxis(ahead[:, 0] + behind[:, 0], 1, 0))[:, None]
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total)
        both = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, :, None, None])
        slope_w = np.bincount(active, np.repeat((y - chance)[real], sizes), len(names)) / n - decay * w
        slope_m = (seen - (both * pairs[:, :, None, None]).sum(axis=(0, 1))) / n - decay * moves
        speed_w, speed_m = speed_w + slope_w ** 2, speed_m + slope_m ** 2
        w += slope_w / np.sqrt(speed_w + 1e-10)
        moves += slope_m / np.sqrt(speed_m + 1e-10)
    return BlockModel(dict(zip(names, w.tolist(), strict=True)), moves.tolist())


def labelled_variants(pages: list[str], seed: int = 0) -> list[tuple[list[Block], list[bool]]]:
    """Labelled block sequences of the pages that mark up their article, each also in disguise and with more furniture."""
    draw, out, texts = Random(seed), [], []

    def furniture() -> tuple[str, str]:
        tag, names = draw.choice(FURNITURE)
        return tag, draw.choice([names, draw.choice(names.split() or [""])])

    for page in pages:
        blocks = page_blocks(page)
        inside = [any(t in {"article", "main"} for t, _ in b.path) and not any(t in {"nav", "aside", "footer", "form"} for t, _ in b.path) for b in blocks]
        if not any(inside):
            continue
        out.append((blocks, inside))
        texts = (texts + [b.text for b, own in zip(blocks, inside, strict=True) if own])[-500:]
        for _ in range(3):
            around, leaf = draw.choice(ARTICLE_NAMES), [("p", "")]
            others = {b.path: furniture() for b, own in zip(blocks, inside, strict=True) if not own}
            new = [(Block(b.text, (around, *(p for p in b.path if p[0] not in {"article", "main", "html", "body"})) if own else (others[b.path], b.path[-1] if b.path else ("p", "")), b.linked), own)
                   for b, own in zip(blocks, inside, strict=True)]
            for _ in range(draw.randint(2, 6)):
                own = [i for i, (_, own) in enumerate(new) if own]
                kind, at = furniture(), draw.choice([draw.randint(0, len(new)), draw.randint(own[0], own[-1] + 1)])
                within = 0 < at < len(new) and new[at - 1][1] and new[at][1]
                path = ((around,) if within else ()) + (kind, *leaf * draw.randint(0, 1))
                new[at:at] = [(Block(draw.choice(texts)[:draw.choice([20, 80, 400, 2000])], path), False) for _ in range(draw.randint(1, 4))]
            for _ in range(draw.randint(0, 5)):  # between two blocks of the article
                own = [i for i, (_, own) in enumerate(new) if own]
                belongs = draw.random() < 0.6
                part, most = draw.choice(ARTICLE_PARTS) if belongs else (("p",) * draw.randint(0, 1), 2)
                path = (new[own[0]][0].path[0], *(() if belongs else (draw.choice(INTRUSIONS),)), *((tag, "") for tag in part))
                at = draw.choice(own[:-1] or own) + belongs
                new[at:at] = [(Block(draw.choice(texts)[:draw.choice([3, 12, 40, 200])].strip() or "1", path), belongs) for _ in range(draw.randint(1, most))]
            out.append(([b for b, _ in new], [own for _, own in new]))
    return out


def fit_block_model(pages: DataFrame, max_pages: int = 100, html_col: str = "html") -> BlockModel:
    """Learn from about ``max_pages`` pages that mark up their article, drawn over the whole table by a hash of their text.

    A share of the pages is drawn before any is fetched, so the driver gets no more on a larger
    table. Without such pages the model learns from one made-up page and its variants.
    """
    marked = pages.select(pages[html_col].alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))
    share = min(1_000_000, -(-max_pages * 1_000_000 // max(1, marked.count())))
    rows = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share).limit(2 * max_pages).collect()
    return train(labelled_variants(sorted(r["html"] for r in rows)) or labelled_variants([PLAIN_PAGE] * 10))


def extract_main_text(pages: DataFrame, model: BlockModel, html_col: str = "html") -> DataFrame:
    """``pages`` without the html, with ``text``: the main text's blocks, one a line. Empty for a null or empty page.

    A column that is already named ``text`` is replaced. Rows and repeats stay as they are.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c.lower() not in {html_col.lower(), "text"}]
    source = pages.select(*kept, pages[html_col].alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("_html").to_pylist():
                blocks = page_blocks(page or "")
                texts.append("\n".join(b.text for b, own in zip(blocks, shared.value.decode(blocks), strict=True) if own))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return source.mapInArrow(run, source.select(*kept, F.col("_html").cast("string").alias("text")).schema)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_model(pages)).withColumn("n_chars", F.length("text").cast("long"))
