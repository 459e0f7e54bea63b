"""Main text extraction from web pages using per-host wrappers (inferred page templates).

Pages are parsed map-side, and only their expressions, which contain no text, are shuffled. Expressions with the same
shape are combined within the task. Each host's shapes are aligned in two stages, first within salted groups and then
across them, so even a host with a third of all pages causes no skew. The wrappers are then joined back to the pages.

A wrapper captures what a single page cannot show: which text is site boilerplate, and which slots hold long text that
varies between pages. This locates the article even when it is shorter than the page's footer.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.batches import iter_strings
from metrogauge.llm.documents import text_or_empty
from metrogauge.llm.html_blocks import (
    PROSE_TAGS,
    BlockParser,
    MarkupHint,
    Element,
    Text,
)
from metrogauge.llm.wrappers import (
    GROUP,
    TEXT,
    Term,
    build_expression,
    from_bytes,
    generalize,
    outline,
    prune_wrapper,
    to_bytes,
)
from metrogauge.operators.skew import lookup_join
from metrogauge.session import materialize, register_module_by_value

register_module_by_value(__name__)

_EXPRESSION_SCHEMA = "host string, shape bigint, wrapper binary"
_EXPRESSIONS_PER_BATCH = 1024
_MAX_BUFFERED_TERMS = 50_000

# Weight of an element's text in its parent's score, so the innermost element containing the article scores highest.
_NESTED_SHARE = 0.5
_HINT_WEIGHTS = {
    MarkupHint.NONE: 1.0,
    MarkupHint.CONTENT: 4.0,
    MarkupHint.DOUBTFUL: 0.05,
}
# Text inside an element named like a sidebar or form must exceed this many characters to count as an article.
_DOUBTFUL_CHARS = 200
# Each page is counted twice: once during wrapper inference and once during extraction.
_SELF_OCCURRENCES = 2
# Text is part of the template once two other pages have it in the same position.
_MIN_TEMPLATE_OCCURRENCES = _SELF_OCCURRENCES + 2
_CONTAINER_TAGS = {"div", "ol", "section", "table", "ul"}


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            text_or_empty(url),
            r"\A\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )


def infer_wrappers(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    salts: int = 1024,
    most_terms: int = 4096,
) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` that matches all its pages. Deserialize it with ``wrappers.from_bytes``.

    Shapes are aligned in hash order, so the result is deterministic. A wrapper that exceeds ``most_terms`` has its
    rarest terms pruned; during extraction they are restored from the page itself. Null HTML is treated as an empty
    page, pages without a host are skipped, and duplicate rows are each counted.
    """
    host_pages = pages.select(
        extract_host(url_col).alias("host"), text_or_empty(html_col).alias("html")
    ).filter("host <> ''")
    expressions = host_pages.mapInArrow(_build_page_expressions, _EXPRESSION_SCHEMA)
    for num_salts in (salts, 1):
        salted = expressions.withColumn("salt", F.pmod("shape", num_salts)).repartition(
            "host", "salt"
        )
        align_fn = partial(_align_groups, most_terms=most_terms)
        expressions = salted.sortWithinPartitions("host", "salt", "shape").mapInArrow(
            align_fn, _EXPRESSION_SCHEMA
        )
    return expressions.drop("shape")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, with one block per line.

    ``wrappers`` is a precomputed result of ``infer_wrappers``; by default they are inferred from ``pages``. Character
    references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are excluded.

    Null or empty HTML, or a page without an article, produces an empty string. There is no limit on page length or
    depth. A page with an unknown or null host is used as its own wrapper. Ties go to the first candidate element.
    Duplicate rows produce duplicate results, other columns are ignored, and empty input returns no rows.
    """
    wrappers = (
        materialize(infer_wrappers(pages, url_col, html_col))
        if wrappers is None
        else wrappers
    )

    @F.arrow_udf("string")
    def extract(html: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        parser = BlockParser()
        load_wrapper = lru_cache(64)(from_bytes)
        templates = (
            load_wrapper(payload) if payload else None
            for payload in iter_strings(serialized_wrappers)
        )
        return pa.array(
            map(_extract_main_text, map(parser.read, iter_strings(html)), templates),
            pa.string(),
        )

    host_pages = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        extract_host(url_col).alias("host"),
        text_or_empty(html_col).alias("html"),
    )
    joined = lookup_join(
        host_pages,
        wrappers.select("host", "wrapper"),
        ["host"],
        ["page_id", "url"],
        "left",
    )
    return joined.select(
        "page_id",
        "url",
        extract("html", F.expr("coalesce(wrapper, X'')")).alias("text"),
    )


def _to_record_batches(
    expressions: Iterable[tuple[tuple[str, int], Term]],
) -> Iterator[pa.RecordBatch]:
    rows = ((host, shape, to_bytes(term)) for (host, shape), term in expressions)
    while batch_rows := list(itertools.islice(rows, _EXPRESSIONS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows))), ["host", "shape", "wrapper"]
        )


def _build_page_expressions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build an expression for each page and combine them map-side by host and shape.

    Expressions with the same markup differ only in their text, so merge order does not matter.
    """
    shapes, buffered_terms = {}, 0
    for batch in batches:
        parser = BlockParser()
        for host, html in zip(iter_strings(batch["host"]), iter_strings(batch["html"])):
            page = build_expression(parser.read(html))
            tokens = [
                f"{' '.join(term.label)} {len(term.body)} {term.repeated}"
                for term in page.walk()
            ]
            key = host, xxhash.xxh3_64_intdigest("\n".join(tokens).encode()) >> 1
            buffered_terms += 0 if key in shapes else len(tokens)
            shapes[key] = generalize(shapes[key], page) if key in shapes else page
            if buffered_terms > _MAX_BUFFERED_TERMS:
                yield from _to_record_batches(shapes.items())
                shapes, buffered_terms = {}, 0
    yield from _to_record_batches(shapes.items())


def _align_groups(
    batches: Iterator[pa.RecordBatch], most_terms: int
) -> Iterator[pa.RecordBatch]:
    """Align the sorted expressions of each (host, salt) group sequentially. The salt becomes the output ``shape``."""

    def align_group(rows: Iterator[tuple]) -> Term:
        rows_by_shape = itertools.groupby(rows, itemgetter(2))
        shapes = (
            reduce(generalize, (from_bytes(row[3]) for row in group))
            for _, group in rows_by_shape
        )
        wrapper = prune_wrapper(next(shapes), most_terms)
        for shape in shapes:
            wrapper = prune_wrapper(generalize(wrapper, shape), most_terms)
        return wrapper

    columns = "host", "salt", "shape", "wrapper"
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    return _to_record_batches(
        (key, align_group(group))
        for key, group in itertools.groupby(rows, itemgetter(0, 1))
    )


def _extract_main_text(root: Element, wrapper: Term | None) -> str:
    """Align a page with its wrapper and concatenate the text blocks captured by the article's slots."""
    page = build_expression(root, capture=True)
    aligned = generalize(wrapper, page) if wrapper else page
    candidates: list[tuple[float, tuple[Term, ...]]] = []
    _score_elements((aligned,), candidates)
    if not candidates:
        return ""
    _, path = max(candidates, key=itemgetter(0))
    return "\n".join(block.text for block in sorted(set(_iter_article_texts(path))))


def _score_elements(path: tuple[Term, ...], candidates: list) -> tuple[float, bool]:
    """Score the subtree rooted at ``path[-1]``, appending possible article elements to ``candidates``.

    Returns the weighted length of the subtree's distinct non-link text, and whether the current page has text in it.
    """
    term = path[-1]
    if term.label == TEXT:
        distinct_share = (
            1 if term.constant is None else min(_SELF_OCCURRENCES / term.seen, 1)
        )
        return (term.chars - term.link_chars) * distinct_share, bool(term.captures)
    weighted_chars, has_text = 0.0, False
    for child in term.body:
        if child.label.cue != MarkupHint.CHROME:
            child_chars, child_has_text = _score_elements((*path, child), candidates)
            if child.label.cue != MarkupHint.DOUBTFUL:
                weighted_chars += child_chars * (
                    1 if _is_prose(child) else _NESTED_SHARE
                )
                has_text |= child_has_text
    if has_text and not _is_prose(term):
        weight = math.prod(
            _HINT_WEIGHTS[hint] for hint in {node.label.cue for node in path}
        )
        score = (weighted_chars / term.seen - _DOUBTFUL_CHARS * (weight < 1)) * weight
        if score > 0 or weight > 1:
            candidates.append((score, path))
    return weighted_chars, has_text


def _is_prose(term: Term) -> bool:
    return term.label in (TEXT, GROUP) or term.label.tag in PROSE_TAGS


def _has_variable_text(term: Term) -> bool:
    return any(node.label == TEXT and node.constant is None for node in term.walk())


def _is_section(term: Term) -> bool:
    return "section" in (term.label.tag, term.label.name)


def _outermost_section(path: tuple[Term, ...]) -> tuple[Term, ...]:
    """Strip trailing subsections from ``path``, since even a long subsection is only part of the article."""
    end = len(path)
    if _is_section(path[-1]):
        for depth in range(end - 1, 0, -1):
            if path[depth - 1].label == path[-1].label:
                end = depth
            elif path[depth - 1].label != GROUP:
                break
    return path[:end]


def _iter_article_texts(path: tuple[Term, ...]) -> Iterator[Text]:
    """Yield the page's text blocks from the article containing ``path[-1]``, the highest-scoring element."""
    *ancestors, best = _outermost_section(path)
    articles = [term for term in path if term.label.tag == "article"]
    parts = articles[-1:] or [best]
    if ancestors and not articles:
        # With no enclosing <article>, the headline, lead and remaining body sections sit alongside the best element.
        siblings = ancestors[-1].body
        parts += filter(
            _is_prose, itertools.takewhile(lambda term: term is not best, siblings)
        )
        if best.label.name or best.label.tag == "section":
            parts += [term for term in siblings if term.label == best.label]
        elif len(ancestors) > 1:
            parts += [term for term in siblings if outline(term) == outline(best)]
        parts += _iter_headlines(path[0])
    article_varies = _has_variable_text(parts[0])

    def iter_captures(term: Term) -> Iterator[Text]:
        yield from term.captures
        for child in term.body:
            if not _is_boilerplate(child, parts[0].seen, article_varies):
                yield from iter_captures(child)

    yield from iter_captures(parts[0])
    yield from iter_captures(
        Term(
            GROUP,
            tuple(
                part
                for part in parts[1:]
                if _has_variable_text(part) or not article_varies
            ),
        )
    )


def _iter_headlines(term: Term) -> Iterator[Term]:
    if term.label.tag == "h1" and _has_variable_text(term):
        yield term
    elif term.label.cue != MarkupHint.CHROME:
        for child in term.body:
            yield from _iter_headlines(child)


def _is_boilerplate(term: Term, article_count: int, article_varies: bool) -> bool:
    """Check if an element in the article has a non-content hint, or is a recurring block of links or static text."""
    if term.label.cue in (MarkupHint.CHROME, MarkupHint.DOUBTFUL):
        return True
    if (
        not (term.label.name or term.label.tag in _CONTAINER_TAGS)
        or 2 * term.seen < article_count
    ):
        return False
    nodes = list(term.walk())
    texts = [node for node in nodes if node.label == TEXT]
    is_static = all(
        text.constant is not None and text.seen >= _MIN_TEMPLATE_OCCURRENCES
        for text in texts
    )
    is_menu = 2 * sum(text.link_chars for text in texts) > sum(
        text.chars for text in texts
    )
    return (is_static and article_varies) or (
        is_menu and all(node.label.tag != "h1" for node in nodes)
    )
