"""Drop lines that match a template recurring across documents.

Lines are parsed like log messages in He et al., "Drain: An Online Log Parsing Approach with Fixed
Depth Tree" (ICWS 2017): a fixed-depth tree routes each line by its token count and leading tokens,
and within a leaf the positions that vary become wildcards. Here templates are derived from token
counts rather than updated line by line, so the result is independent of line order and a leaf of
any size can be distributed across the cluster.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.expressions import (
    WORD_PATTERN,
    document_key,
    bind_once,
    text_or_empty,
    remove_lines,
    split_words,
)
from forecourt.llm.steps import disable_broadcast, store, join_document_facts
from forecourt.operators.joins import join_null_safe

# Tokens treated as variable fields in any position: those with digits, email addresses and URLs.
_VARIABLE_FIELD_PATTERN = r"[0-9@]|://"
# Matches a token. The capture group excludes a word's trailing punctuation.
_BARE_WORD_PATTERN = r"(\S*[^\s.,;:!?]|\S+)\S*"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Configuration for :func:`drop_template_lines`.

    A line's token count and first ``leading_tokens`` determine its leaf. A token is a constant if
    at least ``constant_share`` of the leaf's lines, and at least ``min_documents``, have it in that
    position. A line's constants form its template if there are more than ``leading_tokens`` of them
    and they make up ``min_similarity`` of its tokens, excluding variable fields. The remaining lines
    are regrouped by additional tokens and recounted, so a template needs no minimum share of its
    leaf. If no template is found for a line, only its variable fields are wildcards.

    A template is recurring if it appears in at least ``min_documents``. Lines with fewer than
    ``leading_tokens`` tokens, such as "Yes.", recur by chance, so their threshold is raised by
    ``chance_factor`` times the count expected from their n-gram frequency in longer lines. Set
    ``short_line_share`` to also keep short lines found in less than that share of distinct texts.
    """

    leading_tokens: int = 3
    constant_share: float = 0.25
    min_similarity: float = 0.6
    min_documents: int = 5
    short_line_share: float | None = None
    chance_factor: float = 3.0


def drop_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, and add ``n_lines_removed``.

    All rows are returned, even if no lines remain. Identical texts count as one document, so
    duplicates do not inflate template counts and all get the same result. Ids may be null. Null
    texts, empty texts and blank lines are unchanged. Texts and lines are never truncated. Empty
    input returns no rows. An existing ``n_lines_removed`` is replaced; other columns are preserved.
    """
    lines = store(_with_templates(_get_frequent_leaf_lines(docs, config), config))
    matched_lines = lines.join(
        _find_recurring_templates(docs, lines, config), "template"
    )
    removals = store(
        matched_lines.groupBy("key").agg(F.collect_set("number").alias("numbers"))
    )

    def build_cleaned_columns(removal: Column) -> dict[str, Column]:
        return {
            "text": remove_lines(F.col("text"), removal["numbers"]),
            "n_lines_removed": F.coalesce(
                F.array_size(removal["numbers"]), F.lit(0)
            ).cast("long"),
        }

    return join_document_facts(
        docs, document_key(), disable_broadcast(removals), build_cleaned_columns
    )


def _find_recurring_templates(
    docs: DataFrame, lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return each ``template`` whose document frequency meets the chance-adjusted threshold."""
    doc_count = F.col("documents")
    is_short = F.col("width") < config.leading_tokens
    texts = docs.select(text_or_empty().alias("text")).distinct()
    counts = store(
        lines.groupBy("template", "width")
        .agg(F.count_distinct("key.content").alias("documents"))
        .filter(doc_count >= config.min_documents)
    )
    if config.short_line_share is not None:
        counts = counts.filter(
            ~is_short | (doc_count >= config.short_line_share * texts.count())
        )
    short_templates = counts.filter(is_short).select("template")
    if short_templates.isEmpty():
        return counts.select("template")
    template_ngrams = store(
        lines.join(short_templates, "template").select("template", "wording").distinct()
    )
    expected_counts = (
        template_ngrams.join(
            _estimate_expected_lines(texts, template_ngrams, config), "wording"
        )
        .groupBy("template")
        .agg(F.sum("expected").alias("expected"))
    )
    chance_margin = F.floor(config.chance_factor * F.coalesce("expected", F.lit(0)))
    with_expected = counts.join(expected_counts, "template", "left")
    return store(
        with_expected.filter(doc_count >= config.min_documents + chance_margin).select(
            "template"
        )
    )


def _estimate_expected_lines(
    texts: DataFrame, template_ngrams: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Estimate each ``wording``'s ``expected`` short-line count from its frequency in longer lines."""
    lines = texts.select(
        F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    )
    length = F.size("words")
    width = F.col("width")
    start = F.col("start")
    is_short = length < config.leading_tokens
    widths = F.array(*map(F.lit, range(1, config.leading_tokens)))
    ngrams = (
        lines.select(
            F.explode(F.array(_normalize_tokens(F.col("line")))).alias("words")
        )
        .withColumn("width", F.explode(widths))
        .filter(~is_short | (width == length))
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - width)))
        .select(
            "width", is_short.alias("alone"), _hash_ngram(start, config).alias("run")
        )
    )
    # N-grams with no match in the left join are aggregated under a null wording.
    target_ngrams = store(template_ngrams.select("wording").distinct())
    counts = store(
        ngrams.join(target_ngrams, F.col("run") == F.col("wording"), "left")
        .groupBy("width", "wording")
        .agg(
            F.count_if("alone").alias("alone"),
            F.count_if(~F.col("alone")).alias("within"),
        )
    )
    rates = counts.groupBy("width").agg(
        F.try_divide(F.sum("alone"), F.sum("within")).alias("rate")
    )
    expected = F.col("within") * F.col("rate")
    return counts.join(F.broadcast(rates), "width").select(
        "wording", expected.alias("expected")
    )


def _normalize_tokens(line: Column) -> Column:
    """Split a line into lowercase tokens without trailing punctuation."""
    return F.regexp_extract_all(F.lower(line), F.lit(_BARE_WORD_PATTERN), 1)


def _hash_ngram(start: Column, config: TemplateTreeConfig) -> Column:
    """Hash ``width`` of the ``words`` from ``start``. Assumes ``width < leading_tokens``."""
    width = F.col("width")
    offsets = range(config.leading_tokens - 1)
    return F.xxhash64(
        width, *[F.when(n < width, F.get("words", start + n)) for n in offsets]
    )


def _get_frequent_leaf_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the lines, hashed into ``cells``, of leaves with at least ``min_documents`` lines."""

    def hash_leaf_path(tokens: Column) -> Column:
        leading = F.slice(tokens, 1, config.leading_tokens)
        path = F.transform(
            leading,
            lambda token: F.when(token.rlike(_VARIABLE_FIELD_PATTERN), "").otherwise(
                token
            ),
        )
        return F.xxhash64(F.size(tokens), path)

    tokens = split_words(F.col("line"))
    lines = (
        docs.select(document_key().alias("key"), text_or_empty().alias("text"))
        .select("key", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("leaf", F.explode(F.transform(F.array(tokens), hash_leaf_path)))
    )
    leaf_sizes = lines.groupBy("leaf").count()
    frequent_leaves = store(
        leaf_sizes.filter(F.col("count") >= config.min_documents).select("leaf")
    )
    is_short = F.col("width") < config.leading_tokens
    return store(
        lines.join(frequent_leaves, "leaf")
        .withColumns(
            {
                "width": F.size(tokens),
                "cells": bind_once(tokens, _hash_positional_tokens),
            }
        )
        .withColumn("words", F.when(is_short, _normalize_tokens(F.col("line"))))
        .withColumn("wording", F.when(is_short, _hash_ngram(F.lit(0), config)))
        .select("key", "number", "leaf", "width", "wording", "cells")
    )


def _hash_positional_tokens(tokens: Column) -> Column:
    """Hash each (position, token) pair except variable fields, or the whole line if none remain."""
    token_hashes = F.transform(
        tokens,
        lambda t, pos: F.when(~t.rlike(_VARIABLE_FIELD_PATTERN), F.xxhash64(pos, t)),
    )
    line_hash = F.array(F.xxhash64(tokens))
    return bind_once(
        F.array_compact(token_hashes),
        lambda c: F.when(F.size(c) > 0, c).otherwise(line_hash),
    )


def _with_templates(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Replace each line's ``cells`` with a ``template`` hash, one row per matching template.

    A ``form`` identifies a distinct set of ``cells`` (positional token hashes) within a leaf.
    """
    forms = lines.groupBy("leaf", "cells").agg(
        F.count_distinct("key.content").alias("lines")
    )
    forms = store(
        forms.withColumns(
            {"form": _hash_token_set(F.col("cells")), "group": F.col("leaf")}
        )
    )
    support = _count_token_support(forms, config)
    leaf_sizes = support.filter(F.col("cell").isNull()).select(
        "group", F.col("support").alias("of_leaf")
    )
    # The filter bounds collect_list to at most 1 / constant_share tokens per position.
    constants = (
        support.join(leaf_sizes, "group")
        .filter(F.col("support") >= config.constant_share * F.col("of_leaf"))
        .groupBy("group")
        .agg(F.collect_list("cell").alias("constants"))
    )
    line_constants = F.array_intersect("cells", "constants")
    template = F.when(
        F.size(line_constants) >= _min_constant_tokens(config),
        _hash_token_set(line_constants),
    )
    labeled_forms = join_null_safe(forms, constants, ["group"], "inner")
    labeled_forms = store(
        labeled_forms.withColumn("template", template).drop("constants")
    )
    templates = labeled_forms.select(
        "form", F.coalesce("template", "form").alias("template")
    )
    unmatched = labeled_forms.filter(F.col("template").isNull()).withColumn(
        "needed", _min_constant_tokens(config)
    )
    unmatched = _with_core_tokens(unmatched, support)
    if not unmatched.isEmpty():
        templates = store(
            templates.union(
                _mine_subgroup_templates(unmatched, support, config)
            ).distinct()
        )
    line_forms = lines.select(
        "key",
        "number",
        "width",
        "wording",
        _hash_token_set(F.col("cells")).alias("form"),
    )
    return line_forms.join(disable_broadcast(templates), "form").drop("form")


def _mine_subgroup_templates(
    forms: DataFrame, leaf_support: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return (``form``, ``template``) pairs for forms not covered by their leaf's constants.

    Each iteration splits the groups by pivot token and recounts support, until a form's whole group
    shares its core or support falls below the threshold. Groups only shrink, so the loop terminates.
    """
    iterations = [forms]
    while not (pending := iterations[-1].filter(~F.col("settled"))).isEmpty():
        regrouped = pending.withColumn("group", F.xxhash64("group", "pivot"))
        iterations.append(
            _with_core_tokens(regrouped, _count_token_support(regrouped, config))
        )
    cores = reduce(DataFrame.union, iterations).withColumn("core", F.sort_array("core"))
    template = _hash_token_set(F.col("core")).alias("template")
    cores = store(cores.select("form", "leaf", "lines", "core", template).distinct())
    frequent_templates = store(
        cores.groupBy("leaf", "template", "core")
        .agg(F.sum("lines").alias("lines"))
        .filter(F.col("lines") >= config.min_documents)
        .drop("lines")
    )
    matched = store(
        cores.join(frequent_templates.select("template"), "template").select(
            "form", "template"
        )
    )
    return matched.union(
        _match_cross_group_forms(
            forms.join(matched, "form", "left_anti"), frequent_templates, leaf_support
        )
    )


def _match_cross_group_forms(
    forms: DataFrame, templates: DataFrame, leaf_support: DataFrame
) -> DataFrame:
    """Return (``form``, ``template``) pairs for forms that a variable token routed to another group.

    Such a form contains a template's entire core, so the core's rarest token serves as the join key.
    """
    core_tokens = templates.withColumn("group", F.col("leaf")).withColumn(
        "cell", F.explode("core")
    )
    rarest_token = F.min_by("cell", F.struct("support", "cell")).alias("cell")
    join_keys = (
        core_tokens.join(leaf_support, ["group", "cell"])
        .groupBy("template")
        .agg(rarest_token)
    )
    has_core = F.size(F.array_except("core", "cells")) == 0
    return (
        forms.select("form", "leaf", F.explode("cells").alias("cell"))
        .join(store(templates.join(join_keys, "template")), ["leaf", "cell"])
        .join(forms.select("form", "cells", "needed"), "form")
        .filter(has_core & (F.size("core") >= F.col("needed")))
        .select("form", "template")
    )


def _with_core_tokens(forms: DataFrame, support: DataFrame) -> DataFrame:
    """Keep forms with enough frequent ``cells`` for a template, adding the top ones as ``core``.

    The ``pivot`` is the core's rarest token. A form is ``settled`` if its whole group has the core.
    """
    token_support = F.when(F.col("cell").isNotNull(), F.struct("support", "cell"))
    ranked = (
        join_null_safe(_explode_token_votes(forms), support, ["group", "cell"], "inner")
        .groupBy("form", "leaf", "group", "lines", "needed")
        .agg(
            F.sort_array(F.collect_list(token_support)).alias("votes"),
            F.max("support").alias("of_group"),
        )
        .filter(F.size("votes") >= F.col("needed"))
        .withColumn("least", F.element_at("votes", -F.col("needed"))["support"])
    )
    core = F.filter("votes", lambda entry: entry["support"] >= F.col("least"))["cell"]
    is_converged = F.col("least") == F.col("of_group")
    new_columns = {
        "cells": F.col("votes.cell"),
        "core": core,
        "pivot": core[0],
        "settled": is_converged,
    }
    return store(ranked.withColumns(new_columns).drop("votes", "least", "of_group"))


def _count_token_support(forms: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Count lines per ``group`` and ``cell``, keeping counts of at least ``min_documents``."""
    counts = (
        _explode_token_votes(forms)
        .groupBy("group", "cell")
        .agg(F.sum("lines").alias("support"))
    )
    return store(counts.filter(F.col("support") >= config.min_documents))


def _explode_token_votes(forms: DataFrame) -> DataFrame:
    """Explode each form to one row per ``cell``, plus a null whose support gives the group size."""
    return forms.withColumn("cell", F.explode(F.array_append("cells", None))).drop(
        "cells"
    )


def _min_constant_tokens(config: TemplateTreeConfig) -> Column:
    """Return how many of a line's ``cells`` must be constant in a template with wildcards."""
    min_matching = F.ceil(config.min_similarity * F.size("cells")).cast("int")
    return F.greatest(min_matching, F.lit(config.leading_tokens + 1))


def _hash_token_set(token_hashes: Column) -> Column:
    """Hash a set of positional token hashes together with their ``leaf``, ignoring order."""
    return F.xxhash64("leaf", F.sort_array(token_hashes))
