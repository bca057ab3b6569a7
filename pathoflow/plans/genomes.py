"""Genome curation: raw submission metadata and lineage calls into the
curated sequences table.

Order of work: exact repeats collapse; the metadata screen keeps genomes of
the two regions with usable dates and clinical hosts; labs are recoded
through the alias list; sequencer and provider are attributed; a sample key
links each genome to its lineage call one-to-one; failed calls are dropped.
Recency (days_past) is anchored on the newest screened collection date,
taken before failed calls are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.functions.columns import (ENVIRONMENTAL_HOSTS, clean_zip, epiweek,
                                         parse_iso_date, sample_key, usable_collection_date,
                                         zip_is_text)
from pathoflow.operators.checks import assert_none
from pathoflow.plans.cases import BORDER_REGION, HOME_REGION
from pathoflow.sources.tables import read_table

# Location rules of the two regions: an exact path and a path prefix.
HOME_LOCATION = "North America/USA/Westland/Harbor County"
BORDER_LOCATION_PREFIX = "North America/Mexico/Costa Alta"
# Sequencer names of the attribution rules, and the author string and id
# prefix that mark the sequencing company and the county lab.
DEFAULT_SEQUENCER = "Core Genomics Lab"
CAMPUS_LAB = "Campus Screening Lab"
COMPANY = "Quillon"
COUNTY_LAB = "County Public Health Lab"
COUNTY_ID_PREFIX = "CTY-PHL-"
# Lineage calls that mean the caller failed.
FAILED_CALLS = ["None", "Unassigned"]
CURATED_SEQUENCE_COLUMNS = ["id", "collection_date", "zipcode", "epiweek", "days_past",
                            "sequencer", "provider", "lineage", "state"]
GENOME_COLUMNS = ["id", "collection_date", "location", "authors", "originating_lab",
                  "zipcode", "host", "percent_coverage_cds"]


# -------------------------------------------------------------- sample lists

def list_entries(lists: DataFrame, name: str) -> DataFrame:
    """Distinct entries of one curated id list."""
    return lists.filter(F.col("list_name") == name).select("entry").distinct()


def list_map(lists: DataFrame, name: str) -> DataFrame:
    """entry -> value of one curated list; the highest line_no wins."""
    return (lists.filter(F.col("list_name") == name)
            .groupBy("entry").agg(F.max_by("value", "line_no").alias("value")))


def recode_once(df: DataFrame, column: str, mapping: DataFrame, out: str) -> DataFrame:
    """Exact one-pass recode of ``column`` through an entry -> value map.

    A name equal to an entry takes its value; other names pass through and
    null stays null.  A value that is itself an entry is not recoded again.
    The aliases, a short curated list, become one map value: a join would
    gather all genomes of a large lab under one key.
    """
    aliases = mapping.filter(F.col("entry").isNotNull()).agg(
        F.map_from_entries(F.collect_list(F.struct("entry", "value")))).scalar()
    name = F.col(column)
    return df.withColumn(out, F.when(F.map_contains_key(aliases, name), F.try_element_at(aliases, name))
                         .otherwise(name))


# ---------------------------------------------------------- metadata screen

def screen(genomes: DataFrame, lists: DataFrame) -> DataFrame:
    """Keep genomes that are not blocked, lie in the two regions, have a
    usable collection date and a clinical (or missing) host; add ``state``.

    The blocked ids, few against the genomes, go to every task, so that the
    genomes stay where they are read.
    """
    loc = F.col("location")
    keep = ((loc == HOME_LOCATION) | loc.startswith(BORDER_LOCATION_PREFIX))
    keep = keep & usable_collection_date("collection_date")
    keep = keep & (F.col("host").isNull() | ~F.col("host").isin(*ENVIRONMENTAL_HOSTS))
    blocked = list_entries(lists, "blocked").withColumnRenamed("entry", "id")
    return (genomes.filter(keep)
            .join(F.broadcast(blocked), "id", "left_anti")
            .withColumn("state", F.when(loc == HOME_LOCATION, F.lit(HOME_REGION))
                        .otherwise(F.lit(BORDER_REGION))))


def metadata_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened genome rows (distinct) with their region label."""
    g = read_table(spark, data_dir, "genome_metadata").dropDuplicates()
    return screen(g, read_table(spark, data_dir, "sample_lists")).select(*GENOME_COLUMNS, "state")


def zip_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw ZIP text with its cleaned form and a not-a-number flag."""
    raw = read_table(spark, data_dir, "genome_metadata").select(F.col("zipcode").alias("raw")).distinct()
    return raw.select("raw", clean_zip("raw").alias("zip"), zip_is_text("raw").alias("is_text"))


def sample_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample key of every distinct genome id and lineage-call taxon."""
    g = (read_table(spark, data_dir, "genome_metadata").select(F.col("id").alias("value"))
         .distinct().withColumn("side", F.lit("genome")))
    c = (read_table(spark, data_dir, "lineage_calls").select(F.col("taxon").alias("value"))
         .distinct().withColumn("side", F.lit("call")))
    return g.unionByName(c).select("side", "value", sample_key("value").alias("key"))


def epiweek_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parsable collection day with its epiweek Sunday."""
    d = (read_table(spark, data_dir, "genome_metadata")
         .select(parse_iso_date("collection_date").alias("collection_date"))
         .filter(F.col("collection_date").isNotNull()).distinct())
    return d.withColumn("epiweek", epiweek("collection_date"))


def lab_alias_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct originating lab with its canonical name."""
    labs = read_table(spark, data_dir, "genome_metadata").select("originating_lab").distinct()
    lists = read_table(spark, data_dir, "sample_lists")
    return recode_once(labs, "originating_lab", list_map(lists, "lab_alias"), "lab") \
        .select("originating_lab", "lab")


# -------------------------------------------------------------- attribution

def listed_ids(lists: DataFrame) -> DataFrame:
    """The ids of the county lab's list and of the campus providers, by sample key.

    ``_listed`` maps each id of a key to whether it is the county lab's and to
    its provider code.  Genomes that are already gathered by sample key for
    their lineage calls meet the lists there, too.
    """
    county, campus = [F.col("list_name") == name for name in ("county_lab", "campus_provider")]
    ids = (lists.filter((county | campus) & F.col("entry").isNotNull()).groupBy("entry")
           .agg(F.bool_or(county).alias("county"),
                F.max_by("value", F.when(campus, F.col("line_no"))).alias("campus_code")))
    entry = F.struct("entry", F.struct("county", "campus_code"))
    return ids.groupBy(sample_key("entry").alias("key")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_listed"))


def attribute(screened: DataFrame, lists: DataFrame, company_flag: str = "_company") -> DataFrame:
    """Add ``lab``, ``sequencer`` and ``provider`` to genomes with their sample ``key``.

    ``company_flag`` names a boolean column telling whether the authors
    field is exactly the sequencing company.  Sequencer rules, later ones
    winning: the default lab; the campus lab; the company; the county lab
    (its id list or id prefix).  Provider: the lab, or for campus genomes the
    per-id provider code, recoded once through the provider aliases; a
    missing provider falls back to the sequencer.
    """
    df = recode_once(screened, "originating_lab", list_map(lists, "lab_alias"), "lab")
    df = df.join(listed_ids(lists), "key", "left").withColumn("_listed", F.try_element_at("_listed", F.col("id")))
    is_campus = F.col("lab") == CAMPUS_LAB
    sequencer = (F.when(F.col("_listed.county") | F.col("id").startswith(COUNTY_ID_PREFIX),
                        F.lit(COUNTY_LAB))
                 .when(F.col(company_flag), F.lit(COMPANY))
                 .when(is_campus, F.lit(CAMPUS_LAB))
                 .otherwise(F.lit(DEFAULT_SEQUENCER)))
    df = df.withColumn("sequencer", sequencer).withColumn(
        "_provider_raw", F.when(is_campus, F.col("_listed.campus_code")).otherwise(F.col("lab")))
    df = recode_once(df, "_provider_raw", list_map(lists, "provider_alias"), "_provider")
    return (df.withColumn("provider", F.coalesce("_provider", "sequencer"))
            .drop("_listed", "_provider_raw", "_provider"))


def sequencer_provider_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequencing lab and sample provider of every screened genome."""
    s = (screened_rows_compact(spark, data_dir).select("id", "originating_lab", "_company").distinct()
         .withColumn("key", sample_key("id")))
    lists = read_table(spark, data_dir, "sample_lists")
    return one_per_id(attribute(s, lists).select("id", "lab", "sequencer", "provider"))


def one_per_id(attributed: DataFrame) -> DataFrame:
    """One row per id.  Of several, the first by lab, sequencer and provider
    name stays, missing names last."""
    names = ["lab", "sequencer", "provider"]
    order = F.struct(*[f(n) for n in names for f in (F.isnull, F.col)])
    first = F.min_by(F.struct(*names), order)
    return attributed.groupBy("id").agg(first.alias("_first")).select("id", "_first.*")


# ------------------------------------------------------------- lineage join

def distinct_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lineage calls with their sample key."""
    return (read_table(spark, data_dir, "lineage_calls").dropDuplicates()
            .withColumn("key", sample_key("taxon")))


def row_hash(columns: list[str], seed: str = "") -> F.Column:
    """64-bit hash of a whole row that tells a null from any value."""
    return F.xxhash64(F.lit(seed), *[f(c) for c in columns for f in (F.isnull, F.col)])


def by_sample_key(rows: DataFrame) -> DataFrame:
    """The rows, those of a sample ``key`` in one partition.

    There are as many partitions as the session shuffles to.  Adaptive execution
    would merge them into a few large ones, whose sorts do not fit in memory, if
    their number were not given.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")


def keys_of_rows(rows: DataFrame, id_column: str) -> DataFrame:
    """Each sample key with its smallest id and whether different rows share it.

    Exact repeats of a row are fine: the least and the greatest row hash
    differ if the rows do.  Most keys have one row, so rows are only grouped
    where they meet; a task that reads a large file could not hold its keys.
    """
    hashed = rows.select(sample_key(id_column).alias("key"), F.col(id_column).alias("id"),
                         row_hash(rows.columns).alias("row"))
    return (by_sample_key(hashed).groupBy("key")
            .agg(F.min("id").alias("id"), F.min("row").alias("low"), F.max("row").alias("high"))
            .select("key", "id", (F.col("low") != F.col("high")).alias("repeated")))


def lineage_join_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened genomes with their call (status kept / failed_call), plus one
    row per sample key repeated on either side (status repeated_key)."""
    screened = screened_rows_compact(spark, data_dir)
    calls = read_table(spark, data_dir, "lineage_calls")
    # Two hashes stand for the other columns where exact repeats are dropped.
    genomes = (screened.select("id", *[row_hash(screened.columns, seed).alias(f"row{seed}") for seed in "12"])
               .distinct().select("id", sample_key("id").alias("key")))
    joined = (genomes.join(distinct_calls(spark, data_dir).select("key", "lineage"), "key", "left")
              .select("key", "id", "lineage",
                      F.when(F.col("lineage").isin(*FAILED_CALLS), F.lit("failed_call"))
                      .otherwise(F.lit("kept")).alias("status")))
    # One row per repeated key: no id when the calls repeat it, else the
    # smallest genome id.
    call_repeats = keys_of_rows(calls, "taxon").filter("repeated").select("key", F.lit(True).alias("call_side"))
    repeats = (keys_of_rows(screened, "id").join(call_repeats, "key", "left")
               .filter(F.col("repeated") | F.col("call_side"))
               .select("key", F.when(F.col("call_side"), F.lit(None).cast("string"))
                       .otherwise(F.col("id")).alias("id"),
                       F.lit(None).cast("string").alias("lineage"),
                       F.lit("repeated_key").alias("status")))
    return joined.unionByName(repeats)


def authors_digest(authors: str | F.Column) -> F.Column:
    """128-bit fingerprint of the authors text: two independently seeded
    64-bit hashes, so rows that differ only in authors stay distinct."""
    a = F.col(authors) if isinstance(authors, str) else authors
    return F.struct(F.xxhash64(a).alias("h1"), F.xxhash64(F.lit("\u0001"), a).alias("h2"),
                    F.length(a).alias("n"))


def screened_rows_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened genome rows with the long authors text folded into a company
    flag and a fingerprint, so that later shuffles carry a few bytes instead
    of up to a few kilobytes per row."""
    g = read_table(spark, data_dir, "genome_metadata")
    folded = (g.withColumn("_company", F.coalesce(F.col("authors") == COMPANY, F.lit(False)))
              .withColumn("_authors_digest", authors_digest("authors"))
              .drop("authors"))
    lists = read_table(spark, data_dir, "sample_lists")
    return screen(folded, lists)


def assert_unique_sample_keys(rows: DataFrame, id_column: str, what: str) -> None:
    """Fail if two different rows share a sample key, whatever their region or call."""
    assert_none(keys_of_rows(rows, id_column).filter("repeated").select("key"), what)


def newest_screened_date(genomes: DataFrame, lists: DataFrame) -> F.Column:
    """Newest collection date among screened genomes, as a scalar subquery.

    The maximum needs no dedup, so it reads only the four columns the
    screen looks at.
    """
    narrow = genomes.select("id", "collection_date", "location", "host")
    return (screen(narrow, lists)
            .agg(F.max(parse_iso_date("collection_date"))).scalar())


def with_calls(screened: DataFrame, calls: DataFrame, lists: DataFrame) -> DataFrame:
    """Screened genomes with clean dates and ZIPs, their labs and their lineage
    call, failed calls included.

    ``screened`` holds one screened row per sample ``key`` with a ``_company``
    flag; ``calls`` one lineage per sample key.
    """
    base = (screened
            .withColumn("collection_date", parse_iso_date("collection_date"))
            .withColumn("zipcode", clean_zip("zipcode")))
    attributed = attribute(base, lists)
    return (attributed.join(calls.select("key", "lineage"), "key", "left")
            .withColumn("epiweek", epiweek("collection_date")))


def curate_genomes(screened: DataFrame, calls: DataFrame, lists: DataFrame,
                   anchor: F.Column) -> DataFrame:
    """The curation steps after the screen, for any input of ``with_calls``;
    ``anchor`` is the recency anchor."""
    return (with_calls(screened, calls, lists)
            .filter(F.col("lineage").isNull() | ~F.col("lineage").isin(*FAILED_CALLS))
            .select("id", "collection_date", "zipcode", "epiweek",
                    F.datediff(anchor, F.col("collection_date")).alias("days_past"),
                    "sequencer", "provider", "lineage", "state"))


def gathered(rows: DataFrame) -> DataFrame:
    """The distinct rows, those of a sample ``key`` in one partition.  Copies
    of a row take no memory where they meet."""
    return by_sample_key(rows).distinct()


def _checked_inputs(spark: SparkSession, data_dir: str, *more: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One row per screened genome, one call per sample key, and the lists.

    Fails if different rows share a sample key.  All rows of a key are then
    copies.  Genomes have the columns that curation reads, and ``more``.
    """
    calls = read_table(spark, data_dir, "lineage_calls")
    assert_unique_sample_keys(calls, "taxon", "lineage_calls sample key")
    screened = screened_rows_compact(spark, data_dir)
    assert_unique_sample_keys(screened, "id", "genome_metadata sample key")
    genomes = screened.select(sample_key("id").alias("key"), "id", "collection_date", "zipcode",
                              "originating_lab", "_company", "state", *more)
    return (gathered(genomes), gathered(calls.select(sample_key("taxon").alias("key"), "lineage")),
            read_table(spark, data_dir, "sample_lists"))


def sequencing_quality_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and missing lineage calls and the median coverage of every
    sequencing lab by region and week."""
    failed = F.col("lineage").isin(*FAILED_CALLS)
    counts = (with_calls(*_checked_inputs(spark, data_dir, "percent_coverage_cds")).groupBy("state", "sequencer", "epiweek")
              .agg(F.count(F.lit(1)).alias("genomes"), F.count_if(F.col("lineage").isNull()).alias("no_call"),
                   F.count_if(failed).alias("failed_calls"),
                   F.median("percent_coverage_cds").alias("median_coverage")))
    called = F.col("genomes") - F.col("no_call")
    return counts.select("state", "sequencer", "epiweek", "genomes", "no_call", "failed_calls",
                         F.try_divide("failed_calls", called).alias("failed_share"), "median_coverage")


def genome_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated sequences table, one row per screened genome with a
    usable call.  Fails, naming the keys, when a sample key repeats on either
    side; no later filter can hide a repeat.
    """
    screened, calls, lists = _checked_inputs(spark, data_dir)
    anchor = newest_screened_date(read_table(spark, data_dir, "genome_metadata"), lists)
    return curate_genomes(screened, calls, lists, anchor)


def sequence_window_filter_of(seqs: DataFrame, region: str = HOME_REGION,
                              window: int | None = None, provider: str | None = None,
                              sequencer: str | None = None, zip: str | None = None) -> DataFrame:
    """Curated sequences of one region with the optional filters, all applied."""
    cond = F.col("state") == region
    if window is not None:
        cond = cond & (F.col("days_past") <= int(window))
    if provider is not None:
        cond = cond & (F.col("provider") == provider)
    if sequencer is not None:
        cond = cond & (F.col("sequencer") == sequencer)
    if zip is not None:
        cond = cond & (F.col("zipcode") == zip)
    return seqs.filter(cond)


def sequence_window_filter(spark: SparkSession, data_dir: str, region: str = HOME_REGION,
                           window: int | None = None, provider: str | None = None,
                           sequencer: str | None = None, zip: str | None = None) -> DataFrame:
    """The curated sequences of one region, optionally filtered."""
    return sequence_window_filter_of(genome_curation(spark, data_dir), region, window,
                                     provider, sequencer, zip)



# ------------------------------------------------------- SQL statements
# DuckDB statements over the landed tables stating the results of the
# queries above; the tests compare each query with its statement.

def _key_sql(v: str) -> str:
    after = f"substr({v}, strpos({v}, 'GENO-') + 5)"
    return (f"(case when strpos({v}, 'GENO-') > 0 and regexp_matches({after}, '^[0-9]') "
            f"then regexp_extract({after}, '^([0-9]+)', 1) else {v} end)")


def _zip_sql(raw: str) -> tuple[str, str]:
    rest = f"split_part(split_part({raw}, '-', 1), ':', 1)"
    blank = f"({raw} is null or regexp_matches({rest}, '^\\s*$'))"
    trimmed = f"regexp_replace({rest}, '^\\s+|\\s+$', '', 'g')"
    numeric = f"regexp_matches({trimmed}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')"
    zip_ = (f"(case when not {blank} and {numeric} then cast(cast(abs(round_even(cast({trimmed} "
            f"as decimal(38,10)), 0)) as decimal(38,0)) as varchar) end)")
    return zip_, f"(not {blank} and not {numeric})"


ZIP_CLEAN_SQL = (f"select raw, {_zip_sql('raw')[0]} as zip, {_zip_sql('raw')[1]} as is_text "
                 f"from (select distinct zipcode as raw from genome_metadata)")

SAMPLE_KEY_SQL = f"""
select 'genome' as side, value, {_key_sql('value')} as key
from (select distinct id as value from genome_metadata)
union all
select 'call' as side, value, {_key_sql('value')} as key
from (select distinct taxon as value from lineage_calls)"""

EPIWEEK_SQL = """
select d as collection_date, d - cast(dayofweek(d) as integer) as epiweek
from (select distinct try_strptime(collection_date, '%Y-%m-%d')::date as d from genome_metadata
      where regexp_matches(collection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'))
where d is not null"""

_SCREEN_CTE = """
screened as (select g.*, case when location = 'North America/USA/Westland/Harbor County'
                              then 'Harbor County' else 'Costa Alta' end as state
             from (select distinct * from genome_metadata) g
             where (location = 'North America/USA/Westland/Harbor County'
                    or starts_with(location, 'North America/Mexico/Costa Alta'))
               and collection_date is not null and not starts_with(collection_date, '19')
               and not contains(collection_date, '/')
               and collection_date not in ('NaT', 'nan', 'Unknown', 'missing')
               and (host is null or host not in ('Environment', 'Environmental'))
               and id not in (select entry from sample_lists where list_name = 'blocked'))
"""

_ATTRIBUTION_CTE = f"""{_SCREEN_CTE},
lab_alias as (select entry, arg_max_null(value, line_no) as value from sample_lists
              where list_name = 'lab_alias' group by entry),
provider_alias as (select entry, arg_max_null(value, line_no) as value from sample_lists
                   where list_name = 'provider_alias' group by entry),
campus as (select entry, arg_max_null(value, line_no) as value from sample_lists
           where list_name = 'campus_provider' group by entry),
labelled as (select s.*, case when la.entry is not null then la.value else s.originating_lab end
                              as lab
             from screened s left join lab_alias la on s.originating_lab = la.entry),
sequenced as (select l.*,
                     case when l.id in (select entry from sample_lists where list_name = 'county_lab')
                               or starts_with(l.id, 'CTY-PHL-') then 'County Public Health Lab'
                          when l.authors = 'Quillon' then 'Quillon'
                          when l.lab = 'Campus Screening Lab' then 'Campus Screening Lab'
                          else 'Core Genomics Lab' end as sequencer,
                     case when l.lab = 'Campus Screening Lab' then c.value else l.lab end
                         as provider_raw
              from labelled l left join campus c on l.id = c.entry),
attributed as (select q.*, coalesce(case when pa.entry is not null then pa.value
                                         else q.provider_raw end, q.sequencer) as provider
               from sequenced q left join provider_alias pa on q.provider_raw = pa.entry)
"""

METADATA_SCREEN_SQL = f"""with {_SCREEN_CTE}
select id, collection_date, location, authors, originating_lab, zipcode, host,
       percent_coverage_cds, state from screened"""

LAB_ALIAS_RECODE_SQL = """
with lab_alias as (select entry, arg_max_null(value, line_no) as value from sample_lists
                   where list_name = 'lab_alias' group by entry)
select l.originating_lab, case when a.entry is not null then a.value else l.originating_lab end
    as lab
from (select distinct originating_lab from genome_metadata) l
left join lab_alias a on l.originating_lab = a.entry"""

SEQUENCER_PROVIDER_ATTRIBUTION_SQL = f"""with {_ATTRIBUTION_CTE}
select distinct on (id) id, lab, sequencer, provider from attributed
order by id, lab nulls last, sequencer nulls last, provider nulls last"""

SEQUENCES_CTE = f"""{_ATTRIBUTION_CTE},
calls as (select {_key_sql('taxon')} as key, lineage from (select distinct * from lineage_calls)),
keyed as (select a.*, {_key_sql('a.id')} as key,
                 case when regexp_matches(a.collection_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                      then try_strptime(a.collection_date, '%Y-%m-%d')::date end as cdate
          from attributed a),
anchor as (select max(cdate) as newest from keyed),
sequences as (select k.id, k.cdate as collection_date, {_zip_sql('k.zipcode')[0]} as zipcode,
                     k.cdate - cast(dayofweek(k.cdate) as integer) as epiweek,
                     cast(anchor.newest - k.cdate as integer) as days_past,
                     k.sequencer, k.provider, c.lineage, k.state
              from keyed k cross join anchor left join calls c on k.key = c.key
              where c.lineage is null or c.lineage not in ('None', 'Unassigned'))
"""

GENOME_CURATION_SQL = f"with {SEQUENCES_CTE} select * from sequences"

LINEAGE_JOIN_VALIDATION_SQL = f"""with {_SCREEN_CTE},
g as (select id, {_key_sql('id')} as key from screened),
c as (select {_key_sql('taxon')} as key, lineage from (select distinct * from lineage_calls))
select g.key, g.id, c.lineage,
       case when c.lineage in ('None', 'Unassigned') then 'failed_call' else 'kept' end as status
from g left join c on g.key = c.key
union all
select coalesce(gr.key, cr.key), case when cr.key is not null then cast(null as varchar)
                                       else gr.genome_id end,
       cast(null as varchar), 'repeated_key'
from (select key, min(id) as genome_id from g group by key having count(*) > 1) gr
full join (select key from c where key in (select key from g)
           group by key having count(*) > 1) cr on gr.key = cr.key"""
