"""Document Merkle trees with four levels: root, sections, paragraphs and sentences.

Equal root hashes imply equal texts. When two roots differ, descending only into the differing branches finds the
edited sentences. A paragraph includes its trailing line breaks. A section ends at an empty line, and also at a
content-defined boundary about every eight paragraphs, chosen by hash so that an insertion shifts no other
boundary. Very long sentences are chunked the same way, about every eight words.

Trees are built and compared with row-level SQL expressions, without a shuffle, for texts of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendcast.functions.arrays import let, prefix_scan
from spendcast.functions.sql import literal, named_columns
from spendcast.llm.columns import restore_original_columns, nest_original_columns

LEVELS = ("section", "paragraph", "sentence")

_PARAGRAPH_PATTERN = r"[^\n]+\n*|\n+"
_SENTENCE_PATTERN = r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*"
# A paragraph ends a section if its hash starts with 0 or 1, i.e. 2 of the 16 hex digits.
_SECTION_BOUNDARY_THRESHOLD = "2"
_MAX_SENTENCE_BYTES = 256
# Tokens for chunking long sentences: single characters in scripts without spaces, otherwise words.
_ATOM_PATTERN = r"[⺀-퟿]\s*|[^\s⺀-퟿]{1,32}\s*|\s+"
_ATOMS_PER_LEAF = 8
_SHORT_HASH_DIGITS = 12

# Patterns for the children that follow the hash and length of a serialized branch.
_SUBTREE_PATTERNS = {
    "section": r"\(.*?\)\)",
    "paragraph": r"\([^)]*+\)",
    "sentence": "",
}
_BRANCH_LENGTH = "bigint(substring_index(substring_index(branch, '(', 1), '.', -1))"
_IS_STUB = "startswith(branch, '.')"
_MAX_LINEAR_SEARCH_BRANCHES = 256


def merkle_tree(text: str) -> str:
    """Return a SQL expression that builds the Merkle tree of a text, treating null as empty.

    Each node has a SHA-256 ``hash`` and its length in ``chars``. All nodes except sentences have ``children``.
    """
    leaf = "struct(sha2(concat('sentence:', sentence), 256) AS hash, bigint(length(sentence)) AS chars)"
    leaves = f"transform({_split_sentences('paragraph')}, sentence -> {leaf})"
    is_section_end = f"""at + 1 = size(paragraphs) OR paragraph.hash < '{_SECTION_BOUNDARY_THRESHOLD}'
        OR endswith(paragraph_texts[at], {literal("\n\n")})"""
    section_paragraphs = let(
        "slice(paragraphs, opened + 1, closed - opened)",
        opened="coalesce(get(section_ends, at - 1), 0)",
    )
    return let(
        _parent_node(
            "document",
            f"transform(section_ends, (closed, at) -> {_parent_node('section', section_paragraphs)})",
        ),
        paragraph_texts=f"regexp_extract_all(coalesce({text}, ''), {literal(_PARAGRAPH_PATTERN)}, 0)",
        paragraphs=f"transform(paragraph_texts, paragraph -> {_parent_node('paragraph', leaves)})",
        section_ends=f"filter(transform(paragraphs, (paragraph, at) -> IF({is_section_end}, at + 1, 0)), at -> at > 0)",
    )


def fingerprint(text: str) -> str:
    """Return a SQL expression that serializes a text's Merkle tree to a string.

    The root's 64 hex digits come first, followed by the branches in nested parentheses. Below the root, hashes
    are truncated and followed by a dot and the branch length.
    """
    return let(_serialize_node("tree"), tree=merkle_tree(text))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column to every row, including duplicates. Null text is treated as empty."""
    return restore_original_columns(
        nest_original_columns(docs, text="text"), fingerprint=fingerprint("text")
    )


def compare_fingerprints(
    pairs_df: DataFrame,
    old_expr: str,
    new_expr: str,
    similarity_col: str = "likeness",
    edits: str | None = None,
) -> DataFrame:
    """Diff two fingerprints per row, given as SQL expressions, and add similarity and optional edit columns.

    At each level, branches are matched one-to-one by hash, and only unmatched branches are expanded.
    ``similarity_col`` holds the matched text length divided by the length of the union (a multiset Jaccard
    similarity, so duplicates count). It is 1 when the roots are equal or content was only reordered. The column
    named by ``edits`` lists the unmatched sentences: ``change`` (removed or added), ``start`` and ``end``, as
    code point offsets into their own text, end exclusive. The results are null if either fingerprint is null.
    """
    # Rename the input columns instead of nesting them, because Spark cannot prune a struct through many generators.
    passthrough_cols = [f"carried_{index}" for index in range(len(pairs_df.columns))]
    diff_df = pairs_df.selectExpr(
        "*",
        f"isnotnull({old_expr} || {new_expr})",
        f"array({old_expr})",
        f"array({new_expr})",
    )
    diff_df = diff_df.toDF(*passthrough_cols, "is_known", "old", "new")
    for level in LEVELS:
        expanded = (_expand_branches("old", level), _expand_branches("new", level))
        for old_branches, new_branches in (
            expanded,
            (
                _stub_matching_branches("old", "new"),
                _stub_matching_branches("new", "old"),
            ),
        ):
            # The generator stops the optimizer from inlining these expressions into the next step.
            diff_df = diff_df.selectExpr(
                *passthrough_cols,
                "is_known",
                f"inline(array(struct({old_branches} AS old, {new_branches} AS new)))",
            )

    similarity = let(
        f"coalesce(try_divide(kept, {_total_chars('old')} + {_total_chars('new')} - kept), 1)",
        kept=_total_chars(f"filter(old, branch -> {_IS_STUB})"),
    )
    output_exprs = {similarity_col: similarity}
    if edits:
        output_exprs[edits] = (
            f"concat({_unmatched_spans('old', 'removed')}, {_unmatched_spans('new', 'added')})"
        )
    retained_cols = {
        name: column
        for name, column in zip(pairs_df.columns, passthrough_cols)
        if name.lower() not in map(str.lower, output_exprs)
    }
    return diff_df.select(
        *named_columns(
            **retained_cols,
            **{
                name: f"IF(is_known, {expr}, NULL)"
                for name, expr in output_exprs.items()
            },
        )
    )


def locate_edits(versions_df: DataFrame) -> DataFrame:
    """Return one row per edit between ``old_text`` and ``new_text``, along with its ``doc_id``.

    See ``compare_fingerprints`` for the edit fields. Content that only moved produces no rows. Each input row is
    compared independently, and null text is treated as empty.
    """
    fingerprints_df = versions_df.select(
        "doc_id",
        *named_columns(old=fingerprint("old_text"), new=fingerprint("new_text")),
    )
    return compare_fingerprints(
        fingerprints_df, "old", "new", edits="edits"
    ).selectExpr("doc_id", "inline(edits)")


def _split_sentences(paragraph: str) -> str:
    is_boundary = f"atom_no + 1 = size(atoms) OR crc32(atom) % {_ATOMS_PER_LEAF} = 0"
    chunk = let(
        "array_join(slice(atoms, done + 1, cut - done), '')",
        done="coalesce(get(cuts, cut_no - 1), 0)",
    )
    chunks = let(
        f"transform(cuts, (cut, cut_no) -> {chunk})",
        atoms=f"regexp_extract_all(whole, {literal(_ATOM_PATTERN)}, 0)",
        cuts=f"filter(transform(atoms, (atom, atom_no) -> IF({is_boundary}, atom_no + 1, 0)), cut -> cut > 0)",
    )
    return f"""flatten(transform(regexp_extract_all({paragraph}, {literal(_SENTENCE_PATTERN)}, 0),
        whole -> IF(octet_length(whole) > {_MAX_SENTENCE_BYTES}, {chunks}, array(whole))))"""


def _parent_node(level: str, children: str) -> str:
    """Return SQL for the parent of an array of nodes. The hash includes the level, so different levels never match."""
    children_alias = f"{level}_children"
    return let(
        f"""struct(sha2(concat_ws('', '{level}:', {children_alias}.hash), 256) AS hash,
            aggregate({children_alias}.chars, 0L, (total, chars) -> total + chars) AS chars, {children_alias} AS children)""",
        **{children_alias: children},
    )


def _serialize_node(node: str, depth: int = 0) -> str:
    header = (
        f"left({node}.hash, {_SHORT_HASH_DIGITS}), '.', {node}.chars"
        if depth
        else f"{node}.hash"
    )
    if depth == len(LEVELS):
        return f"concat({header})"
    child = LEVELS[depth]
    children = (
        f"transform({node}.children, {child} -> {_serialize_node(child, depth + 1)})"
    )
    return f"concat({header}, '(', array_join({children}, ','), ')')"


def _expand_branches(branches: str, level: str) -> str:
    """Return SQL that replaces each serialized branch with its children at ``level``, leaving stubs in place."""
    child_or_stub_pattern = (
        rf"(?:[(,]|;(?=\.))(\.\d++|\w++\.\d++{_SUBTREE_PATTERNS[level]})"
    )
    return f"regexp_extract_all(concat_ws(';', '', {branches}), {literal(child_or_stub_pattern)})"


def _stub_matching_branches(branches: str, other_branches: str) -> str:
    """Return SQL that replaces branches matched in ``other_branches`` with stubs, which keep only their length.

    Matching is one-to-one, earliest first. Short lists without duplicates use a linear search. Otherwise both
    lists are sorted together, with ``other_branches`` first in each run of equal values, and a running count
    within the run determines which branches are matched.
    """

    def replace_with_stubs(is_matched: str) -> str:
        return f"transform({branches}, (branch, at) -> IF({is_matched}, concat('.', {_BRANCH_LENGTH}), branch))"

    entries = (
        f"transform({other_branches}, other -> struct(other AS branch, -1 AS at))",
        f"transform({branches}, (branch, at) -> struct(branch AS branch, at AS at))",
    )
    is_run_start = "NOT entry.branch <=> get(entries, place - 1).branch"
    sort_based_match = let(
        replace_with_stubs(f"verdicts[size({other_branches}) + at].is_cancelled"),
        entries=f"sort_array(concat({', '.join(entries)}))",
        balances=prefix_scan("transform(entries, entry -> IF(entry.at < 0, -1L, 1L))"),
        run_starts=prefix_scan(
            f"transform(entries, (entry, place) -> bigint(IF({is_run_start}, place, 0)))",
            "greatest(carried, number)",
        ),
        verdicts="""sort_array(transform(entries, (entry, place) ->
            struct(entry.at, balances[place + 1] <= balances[int(run_starts[place + 1])] AS is_cancelled)))""",
    )
    return f"""CASE WHEN NOT arrays_overlap({branches}, {other_branches}) THEN {branches}
        WHEN size({other_branches}) <= {_MAX_LINEAR_SEARCH_BRANCHES} AND size(array_distinct({branches})) = size({branches})
        THEN {replace_with_stubs(f"array_contains({other_branches}, branch)")} ELSE {sort_based_match} END"""


def _total_chars(branches: str) -> str:
    return f"aggregate({branches}, 0L, (total, branch) -> total + {_BRANCH_LENGTH})"


def _unmatched_spans(branches: str, change_type: str) -> str:
    """Return SQL for the character spans of the non-stub branches. Together with the stubs, they cover the text."""
    span = (
        f"struct('{change_type}' AS change, starts[at] AS start, starts[at + 1] AS end)"
    )
    return let(
        f"array_compact(transform({branches}, (branch, at) -> IF({_IS_STUB}, NULL, {span})))",
        starts=prefix_scan(f"transform({branches}, branch -> {_BRANCH_LENGTH})"),
    )
