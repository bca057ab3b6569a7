"""Variant and lineage views of the curated sequences.

The variant dictionaries (variants of concern, VOC, and of interest, VOI)
land as text lines; they are parsed once and joined by exact lineage name
(no ancestry).  Weekly views aggregate to (epiweek, label) first, so the hot
weeks of a wave cost one partial-aggregate row per task.  Zero-filled grids
use the distinct label set as a scalar subquery: the set of lineages or
classes is a small dimension, never a function of the number of genomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathoflow.functions.columns import strip_ws
from pathoflow.plans.genomes import SEQUENCES_CTE, sequence_window_filter_of
from pathoflow.plans.inputs import sequences_input
from pathoflow.plans.cases import HOME_REGION
from pathoflow.sources.tables import read_table

OTHER = "Other"


# ---------------------------------------------------------------- dictionary

def parse_variant_lines(lines: DataFrame) -> DataFrame:
    """``lineage,class`` text lines to (list_name, lineage, variant).

    Lines are trimmed and split at the first comma; a further comma stays in
    the class.  Lines without a comma are skipped; the highest line_no wins
    for a lineage listed twice.
    """
    t = strip_ws("line")
    parsed = (lines.select("list_name", "line_no", t.alias("t"))
              .filter(F.instr("t", ",") > 0)
              .select("list_name", "line_no",
                      F.substring_index("t", ",", 1).alias("lineage"),
                      F.expr("substr(t, instr(t, ',') + 1)").alias("variant")))
    return (parsed.groupBy("list_name", "lineage")
            .agg(F.max_by("variant", "line_no").alias("variant")))


def variant_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage-to-class dictionary of each variant list, the last line winning."""
    return parse_variant_lines(read_table(spark, data_dir, "variant_list_lines"))


def dictionary_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (variant_dictionary(spark, data_dir).filter(F.col("list_name") == name)
            .select("lineage", "variant"))


def with_class(seqs: DataFrame, voc: DataFrame, out: str = "variant") -> DataFrame:
    """Add the VOC class of each row's lineage; 'Other' when unlisted or null."""
    v = voc.select(F.col("lineage").alias("_lin"), F.col("variant").alias("_cls"))
    return (seqs.join(v, seqs["lineage"] == v["_lin"], "left")
            .withColumn(out, F.coalesce("_cls", F.lit(OTHER))).drop("_lin", "_cls"))


def variant_class_lookup(spark: SparkSession, data_dir: str,
                         curated_root: str | None = None) -> DataFrame:
    """Every curated sequence with its variant-of-concern class."""
    seqs = sequences_input(spark, data_dir, curated_root).select("id", "lineage")
    return with_class(seqs, dictionary_list(spark, data_dir, "voc")).select("id", "lineage", "variant")


def _filtered(spark, data_dir, region, window, provider, sequencer, zip,
              curated_root=None) -> DataFrame:
    return sequence_window_filter_of(sequences_input(spark, data_dir, curated_root), region, window,
                                     provider, sequencer, zip)


# --------------------------------------------------------------------- menus

def lineage_menu(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                 curated_root: str | None = None) -> DataFrame:
    """Distinct lineages of a region in sections voc, voi and other, each sorted."""
    lins = (_filtered(spark, data_dir, region, None, None, None, None, curated_root)
            .select("lineage").filter(F.col("lineage").isNotNull()).distinct())
    lists = variant_dictionary(spark, data_dir).groupBy("lineage").agg(
        F.collect_set("list_name").alias("sections"))
    sections = lins.join(lists, "lineage", "left").select(
        "lineage", F.explode(F.coalesce("sections", F.array(F.lit("other")))).alias("section"))
    return sections.select("section", "lineage", F.row_number().over(
        Window.partitionBy("section").orderBy("lineage")).alias("position"))


# ------------------------------------------------------------------ summary

def sequence_summary(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                     provider: str | None = None, sequencer: str | None = None,
                     zip: str | None = None, curated_root: str | None = None) -> DataFrame:
    """Total and last-month (days_past < 30) counts, overall and per VOC class."""
    seqs = _filtered(spark, data_dir, region, None, provider, sequencer, zip, curated_root)
    counts = seqs.groupBy("lineage").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_if(F.col("days_past") < 30).alias("last_month"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "last_month")]
    overall = counts.agg(F.lit("Sequences").alias("category"), *sums)
    voc = dictionary_list(spark, data_dir, "voc")
    per_class = counts.join(voc, "lineage").groupBy(F.col("variant").alias("category")).agg(*sums)
    return overall.unionByName(per_class)


def lineage_ranking(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                    window: int | None = None, provider: str | None = None,
                    sequencer: str | None = None, zip: str | None = None,
                    k: int = 51, curated_root: str | None = None) -> DataFrame:
    """Top-k lineages by sequences, tagged VOI, VOC or other."""
    seqs = _filtered(spark, data_dir, region, window, provider, sequencer, zip, curated_root)
    counts = (seqs.filter(F.col("lineage").isNotNull()).groupBy("lineage")
              .agg(F.count(F.lit(1)).alias("sequences")))
    voc = dictionary_list(spark, data_dir, "voc").select("lineage", F.lit(True).alias("_voc"))
    voi = dictionary_list(spark, data_dir, "voi").select("lineage", F.lit(True).alias("_voi"))
    tagged = (counts.join(voi, "lineage", "left").join(voc, "lineage", "left")
              .withColumn("tag", F.when(F.col("_voi"), F.lit("VOI"))
                          .when(F.col("_voc"), F.lit("VOC")).otherwise(F.lit("other"))))
    w = Window.orderBy(F.col("sequences").desc(), F.col("lineage").asc())
    return (tagged.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rank", "lineage", "sequences", "tag"))


# ------------------------------------------------------------- weekly views

def weekly_grid(counts: DataFrame, label: str, labels: DataFrame | None = None) -> DataFrame:
    """Zero-filled (epiweek, label) grid with shares of the week.

    ``counts`` holds epiweek, label and sequences.  The grid's labels are
    the distinct labels of ``counts`` (or of ``labels``), gathered into one
    array row and attached to every week by an equi-join on a constant key
    (a broadcast of one row).  Everything stays in one plan, so the weekly
    counts are computed once and their shuffle is reused by each branch.
    """
    source = labels if labels is not None else counts.select(label)
    label_set = source.agg(F.sort_array(F.collect_set(label)).alias("_labels")) \
        .withColumn("_one", F.lit(1))
    weeks = counts.select("epiweek").distinct().withColumn("_one", F.lit(1))
    grid = (weeks.join(F.broadcast(label_set), "_one")
            .select("epiweek", F.explode("_labels").alias(label)))
    filled = (grid.join(counts, ["epiweek", label], "left")
              .withColumn("sequences", F.coalesce("sequences", F.lit(0)).cast("bigint")))
    week_total = F.sum("sequences").over(Window.partitionBy("epiweek"))
    return filled.withColumn("share", F.try_divide(F.col("sequences").cast("double"),
                                                   week_total.cast("double")))


def _weekly_counts(rows: DataFrame, label: str) -> DataFrame:
    """Sequences per (epiweek, label).  Rows without a week or label are
    dropped here, once, so every branch of the grid reads the same counts
    (and shares their shuffle)."""
    keep = rows.filter(F.col("epiweek").isNotNull() & F.col(label).isNotNull())
    return keep.groupBy("epiweek", label).agg(F.count(F.lit(1)).alias("sequences"))


def lineage_weekly_counts(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                          window: int | None = None, provider: str | None = None,
                          sequencer: str | None = None, zip: str | None = None,
                          curated_root: str | None = None) -> DataFrame:
    """Weekly counts and shares of every lineage on a zero-filled grid."""
    rows = (_filtered(spark, data_dir, region, window, provider, sequencer, zip, curated_root)
            .filter(F.col("lineage").isNotNull()))
    return weekly_grid(_weekly_counts(rows, "lineage"), "lineage").select(
        "epiweek", "lineage", "sequences", "share")


def lineage_focus_weekly(spark: SparkSession, data_dir: str, lineage: str = "V.2",
                         scaleby: str = "count", region: str = HOME_REGION,
                         window: int | None = None, provider: str | None = None,
                         sequencer: str | None = None, zip: str | None = None,
                         curated_root: str | None = None) -> DataFrame:
    """One lineage against all others per week, as counts or shares."""
    if scaleby not in ("count", "fraction"):
        raise ValueError("scaleby must be 'count' or 'fraction'")
    rows = (_filtered(spark, data_dir, region, window, provider, sequencer, zip, curated_root)
            .filter(F.col("lineage").isNotNull()))
    weekly = rows.groupBy("epiweek").agg(
        F.count_if(F.col("lineage") == lineage).cast("double").alias("focus"),
        F.count_if(F.col("lineage") != lineage).cast("double").alias("rest"))
    if scaleby == "fraction":
        total = F.col("focus") + F.col("rest")
        weekly = weekly.select("epiweek", (F.col("focus") / total).alias("focus"),
                               (F.col("rest") / total).alias("rest"))
    return weekly.select("epiweek", "focus", "rest")


def variant_class_weekly(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                         window: int | None = None, provider: str | None = None,
                         sequencer: str | None = None, zip: str | None = None,
                         curated_root: str | None = None) -> DataFrame:
    """Weekly counts and shares by VOC class; classes ordered by total, Other last."""
    rows = (_filtered(spark, data_dir, region, window, provider, sequencer, zip, curated_root)
            .filter(F.col("lineage").isNotNull()))
    classed = with_class(_weekly_counts(rows, "lineage"), dictionary_list(spark, data_dir, "voc"), "class")
    grid = weekly_grid(classed.groupBy("epiweek", "class").agg(F.sum("sequences").alias("sequences")), "class")
    totals = grid.groupBy("class").agg(F.sum("sequences").alias("_total"))
    # Named classes by total (ties by name), then Other: one ranking over the
    # handful of classes present.
    orders = totals.select("class", F.row_number().over(Window.orderBy(
        (F.col("class") == OTHER).asc(), F.col("_total").desc(), F.col("class").asc()))
        .alias("class_order"))
    return (grid.join(orders, "class", "left")
            .select("epiweek", "class", "sequences", "share", "class_order"))


def top_lineages_in_class(spark: SparkSession, data_dir: str, focus: str = "Omicron",
                          region: str = HOME_REGION, window: int | None = None,
                          provider: str | None = None, sequencer: str | None = None,
                          zip: str | None = None, top: int = 5,
                          curated_root: str | None = None) -> DataFrame:
    """The five biggest lineages of the focus classes per week, the rest pooled."""
    rows = (_filtered(spark, data_dir, region, window, provider, sequencer, zip, curated_root)
            .filter(F.col("lineage").isNotNull()))
    counts = rows.groupBy("epiweek", "lineage").agg(F.count(F.lit(1)).alias("sequences"))
    classed = with_class(counts, dictionary_list(spark, data_dir, "voc"), "class")
    in_focus = F.col("class").startswith(focus)
    ranked = (classed.filter(in_focus).groupBy("lineage").agg(F.sum("sequences").alias("_n"))
              .withColumn("_rank", F.row_number().over(
                  Window.orderBy(F.col("_n").desc(), F.col("lineage").asc())))
              .filter(F.col("_rank") <= top).select("lineage", F.lit(True).alias("_top")))
    # At most ``top`` rows: a broadcast of proven size.
    pooled = f"Other {focus} lineages"
    labelled = (classed.join(F.broadcast(ranked), "lineage", "left")
                .withColumn("label", F.when(F.col("_top"), F.col("lineage"))
                            .when(in_focus, F.lit(pooled)).otherwise(F.lit(OTHER))))
    labels = ranked.select(F.col("lineage").alias("label")).unionByName(
        rows.sparkSession.createDataFrame([(pooled,), (OTHER,)], "label string"))
    weekly = (labelled.filter(F.col("epiweek").isNotNull()).groupBy("epiweek", "label")
              .agg(F.sum("sequences").alias("sequences")))
    grid = weekly_grid(weekly, "label", labels)
    return grid.select("epiweek", "label", "sequences", "share")


def weekly_share(spark: SparkSession, data_dir: str, curated_root: str | None = None) -> DataFrame:
    """Share of each lineage among a region's sequences per week."""
    rows = sequences_input(spark, data_dir, curated_root).filter(F.col("lineage").isNotNull())
    counts = rows.groupBy("state", "epiweek", "lineage").agg(F.count(F.lit(1)).alias("sequences"))
    total = F.sum("sequences").over(Window.partitionBy("state", "epiweek"))
    return counts.select("state", "epiweek", "lineage", "sequences",
                         (F.col("sequences") / total).alias("share"))


# ------------------------------------------------------- SQL statements
# DuckDB statements over the landed tables stating the results of the
# queries above with their default parameters (home region, no filters).

_DICTIONARY_CTE = """
dict_lines as (select list_name, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') as t
               from variant_list_lines),
dictionary as (select list_name, split_part(t, ',', 1) as lineage,
                      arg_max_null(substr(t, strpos(t, ',') + 1), line_no) as variant
               from dict_lines where strpos(t, ',') > 0 group by list_name, split_part(t, ',', 1)),
voc as (select lineage, variant from dictionary where list_name = 'voc'),
voi as (select lineage, variant from dictionary where list_name = 'voi')
"""

VARIANT_DICTIONARY_SQL = f"with {_DICTIONARY_CTE} select list_name, lineage, variant from dictionary"

_CLASSED_CTE = f"""{SEQUENCES_CTE}, {_DICTIONARY_CTE},
home as (select * from sequences where state = 'Harbor County'),
classed as (select h.*, coalesce(v.variant, 'Other') as class
            from home h left join voc v on h.lineage = v.lineage where h.lineage is not null)
"""

VARIANT_CLASS_LOOKUP_SQL = f"""with {SEQUENCES_CTE}, {_DICTIONARY_CTE}
select s.id, s.lineage, coalesce(v.variant, 'Other') as variant
from sequences s left join voc v on s.lineage = v.lineage"""

LINEAGE_MENU_SQL = f"""with {_CLASSED_CTE},
lins as (select distinct lineage from home where lineage is not null),
sections as (select 'voc' as section, lineage from lins where lineage in (select lineage from voc)
             union all
             select 'voi', lineage from lins where lineage in (select lineage from voi)
             union all
             select 'other', lineage from lins
             where lineage not in (select lineage from voc)
               and lineage not in (select lineage from voi))
select section, lineage,
       cast(row_number() over (partition by section order by lineage) as integer) as position
from sections"""

SEQUENCE_SUMMARY_SQL = f"""with {_CLASSED_CTE}
select 'Sequences' as category, count(*) as total, count(*) filter (where days_past < 30)
    as last_month from home
union all
select v.variant, count(*), count(*) filter (where h.days_past < 30)
from home h join voc v on h.lineage = v.lineage group by v.variant"""

LINEAGE_RANKING_SQL = f"""with {_CLASSED_CTE},
counts as (select lineage, count(*) as sequences from home where lineage is not null group by 1)
select * from (
  select cast(row_number() over (order by sequences desc, lineage) as integer) as rank,
         c.lineage, c.sequences,
         case when c.lineage in (select lineage from voi) then 'VOI'
              when c.lineage in (select lineage from voc) then 'VOC' else 'other' end as tag
  from counts c) where rank <= 51"""

LINEAGE_WEEKLY_COUNTS_SQL = f"""with {_CLASSED_CTE},
counts as (select epiweek, lineage, count(*) as n from classed group by 1, 2),
grid as (select w.epiweek, l.lineage from (select distinct epiweek from classed) w,
         (select distinct lineage from classed) l)
select g.epiweek, g.lineage, coalesce(c.n, 0) as sequences,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) over (partition by g.epiweek) as share
from grid g left join counts c on g.epiweek = c.epiweek and g.lineage = c.lineage"""

LINEAGE_FOCUS_WEEKLY_SQL = f"""with {_CLASSED_CTE}
select epiweek, cast(count(*) filter (where lineage = 'V.2') as double) as focus,
       cast(count(*) filter (where lineage <> 'V.2') as double) as rest
from classed group by epiweek"""

VARIANT_CLASS_WEEKLY_SQL = f"""with {_CLASSED_CTE},
counts as (select epiweek, class, count(*) as n from classed group by 1, 2),
grid as (select w.epiweek, c.class from (select distinct epiweek from classed) w,
         (select distinct class from classed) c),
filled as (select g.epiweek, g.class, coalesce(c.n, 0) as sequences
           from grid g left join counts c on g.epiweek = c.epiweek and g.class = c.class),
totals as (select class, sum(sequences) as total from filled group by 1),
orders as (select class, cast(row_number() over (order by total desc, class) as integer) as o
           from totals where class <> 'Other'
           union all
           select 'Other', cast((select count(*) from totals where class <> 'Other') + 1 as integer))
select f.epiweek, f.class, f.sequences,
       f.sequences / sum(f.sequences) over (partition by f.epiweek) as share, o.o as class_order
from filled f join orders o on f.class = o.class"""

TOP_LINEAGES_IN_CLASS_SQL = f"""with {_CLASSED_CTE},
top as (select lineage from (select lineage, count(*) as n from classed
                             where starts_with(class, 'Omicron') group by 1)
        order by n desc, lineage limit 5),
top_labelled as (select epiweek, case when lineage in (select lineage from top) then lineage
                                  when starts_with(class, 'Omicron') then 'Other Omicron lineages'
                                  else 'Other' end as label from classed),
labels as (select lineage as label from top union all select 'Other Omicron lineages'
           union all select 'Other'),
counts as (select epiweek, label, count(*) as n from top_labelled group by 1, 2),
grid as (select w.epiweek, l.label from (select distinct epiweek from classed) w, labels l)
select g.epiweek, g.label, coalesce(c.n, 0) as sequences,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) over (partition by g.epiweek) as share
from grid g left join counts c on g.epiweek = c.epiweek and g.label = c.label"""

WEEKLY_SHARE_SQL = f"""with {SEQUENCES_CTE}
select state, epiweek, lineage, count(*) as sequences,
       count(*) / sum(count(*)) over (partition by state, epiweek) as share
from sequences where lineage is not null group by state, epiweek, lineage"""
