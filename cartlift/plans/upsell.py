"""Naive Bayes upsell jobs: labelled candidate datasets, models, expected-revenue ranking,
leave-one-out evaluation and the popularity and revenue baselines.

All candidates are handled by the same jobs (``candidate`` is a column), the split is a
hash of the receipt id (no join), and prices and per-candidate tables are bounded by the
candidate list, so they are the only broadcasts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.functions import split_side
from cartlift.operators import ranking as R
from cartlift.operators import selection as S
from cartlift.operators.baskets import basket_profiles, item_mean_prices
from cartlift.operators.datasets import align_item_counts, candidate_datasets, label_balance, train_vocabulary
from cartlift.operators.models.naive_bayes import NB_CONTEXT, naive_bayes_fit, naive_bayes_scores
from cartlift.plans.storage import read_table, saved, write_table
from cartlift.session import job_dir
from cartlift.sources import Tables

DEFAULT_LIST = "dips_a"
KS = (1, 3, 5)


class UpsellData:
    """Shared inputs of the upsell jobs for one table folder and candidate list.

    Every job has its own instance: the per-receipt profiles are written once and every
    branch of the job expands them per candidate, instead of re-running the basket shuffle
    per branch (column pruning makes the branches differ, so Spark would not reuse the
    exchange on its own).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST, totals: str = "full"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = Tables(spark, tables_dir)
        self.list_name = list_name
        self.totals = totals

    @cached_property
    def lines(self) -> DataFrame:
        return self.tables.receipt_lines

    @cached_property
    def candidates(self) -> list[tuple[str, int]]:
        return self.tables.candidates(self.list_name)

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per receipt (item-count map, totals, calendar), written once."""
        return saved(basket_profiles(self.lines, with_values=self.totals == "without_target"), "profiles")

    @cached_property
    def datasets(self) -> DataFrame:
        return candidate_datasets(self.profiles, self.candidates, self.totals)

    def side(self, name: str) -> DataFrame:
        """Profiles of the receipts on the 'train' or 'test' side."""
        return self.profiles.where(split_side("receipt_id") == name)

    @property
    def train(self) -> DataFrame:
        return self.datasets.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.datasets.where(F.col("split") == "test")

    @cached_property
    def train_lines(self) -> DataFrame:
        return self.lines.where(F.col("receipt_id").isNotNull() & (split_side("receipt_id") == "train"))

    @cached_property
    def candidate_prices(self) -> DataFrame:
        """(candidate, price): mean price over all lines, 1.0 when unknown; one row per candidate."""
        prices = item_mean_prices(S.only_items(self.lines, S.names(self.candidates)))
        frame = self.spark.range(1).select(F.explode(S.candidate_array(self.candidates)).alias("c")).select("c.candidate")
        return frame.join(prices, frame.candidate == prices.product_name, "left").select(
            "candidate", F.coalesce("mean_price", F.lit(1.0)).alias("price")
        )

    def test_held_pairs(self) -> DataFrame:
        """(receipt_id, candidate) for every test receipt and distinct candidate it holds."""
        held = S.held_candidates(self.lines, self.candidates).where(split_side("receipt_id") == "test")
        return held.select("receipt_id", F.explode("held").alias("candidate"))

    def scored(self, probabilities: DataFrame, rows: DataFrame | None = None, by_price: bool = True) -> DataFrame:
        """Test rows with probability and score (probability x price, or probability alone)."""
        rows = self.test if rows is None else rows
        keys = ["candidate", "receipt_id"] + (["algorithm"] if "algorithm" in probabilities.columns else [])
        if {"candidate_pos", "label"} <= set(probabilities.columns):
            base = probabilities
        else:
            base = rows.select("candidate", "candidate_pos", "receipt_id", "label").join(probabilities, ["candidate", "receipt_id"])
        if by_price:
            base = base.join(F.broadcast(self.candidate_prices), "candidate").withColumn("score", F.col("probability") * F.col("price"))
        else:
            base = base.withColumn("score", F.col("probability"))
        return base.select(*keys, "candidate_pos", "label", "probability", "score")


def _nb(data: UpsellData, context=NB_CONTEXT) -> DataFrame:
    model = naive_bayes_fit(data.side("train"), data.candidates, context, data.totals)
    return naive_bayes_scores(model, data.side("test"), data.candidates, context, data.totals)


def candidate_training_sets(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """One labelled row per candidate and receipt, the candidate's own counts removed."""
    return UpsellData(spark, tables_dir, list_name).datasets.drop("candidate_pos")


def candidate_label_balance(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Rows and positives of each candidate's dataset per side and overall."""
    d = UpsellData(spark, tables_dir, list_name)
    return label_balance(d.datasets, d.candidates)


def feature_alignment(spark: SparkSession, tables_dir: str, candidate: str = "Smoky Dip", list_name: str = DEFAULT_LIST) -> DataFrame:
    """Test rows of one candidate projected onto its training vocabulary."""
    d = UpsellData(spark, tables_dir, list_name)
    rows = d.datasets.where(F.col("candidate") == candidate)
    vocab = train_vocabulary(rows)
    aligned = align_item_counts(rows.where(F.col("split") == "test"), vocab)
    return aligned.select("receipt_id", "item_counts", "dropped_products")


def candidate_naive_bayes_fit(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Laplace-smoothed feature rates per class and the raw prior, per candidate."""
    d = UpsellData(spark, tables_dir, list_name)
    return naive_bayes_fit(d.side("train"), d.candidates)


def candidate_naive_bayes_scores(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Naive Bayes probability for every candidate and test receipt."""
    return _nb(UpsellData(spark, tables_dir, list_name)).select("candidate", "receipt_id", "probability")


def upsell_top3(data: UpsellData, scored: DataFrame, k: int = 3) -> DataFrame:
    """Top-k unheld candidates per test receipt by score."""
    return R.top_k(scored.where(F.col("label") == 0), k)


def test_basket_upsell_top3(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Writes and returns the three add-ons to offer each test receipt by expected revenue."""
    d = UpsellData(spark, tables_dir, list_name)
    recs = upsell_top3(d, d.scored(_nb(d)))
    out = job_dir(spark, "upsell_top3", tables_dir)
    write_table(recs, out)
    return read_table(spark, out)


def _open_recommendations(d: UpsellData, scored: DataFrame) -> DataFrame:
    open_test = scored.join(S.receipts_holding(d.lines, S.names(d.candidates)), "receipt_id", "left_anti")
    return R.top_k(open_test, 3)


def open_basket_recommendations(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Top-3 add-ons by expected revenue for every test receipt holding no candidate."""
    d = UpsellData(spark, tables_dir, list_name)
    return _open_recommendations(d, d.scored(_nb(d)))


def popularity_top_k(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Candidates ranked by units sold on train receipts."""
    d = UpsellData(spark, tables_dir, list_name)
    return R.popularity_list(d.train_lines, d.candidates)


def revenue_top_k(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Candidates with train lines ranked by train revenue."""
    d = UpsellData(spark, tables_dir, list_name)
    return R.revenue_list(d.train_lines, d.candidates)


def leave_one_out_ranks(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Rank of each held candidate of a test receipt when it is hidden."""
    d = UpsellData(spark, tables_dir, list_name)
    return R.leave_one_out_ranks(d.scored(_nb(d)))


def hit_at_k(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Share of leave-one-out trials ranked within K = 1, 3, 5."""
    d = UpsellData(spark, tables_dir, list_name)
    return R.hit_rates(R.leave_one_out_ranks(d.scored(_nb(d))), KS)


def _baselines(d: UpsellData) -> DataFrame:
    pairs = d.test_held_pairs()
    pop = R.baseline_hit_rates(pairs, R.popularity_list(d.train_lines, d.candidates), KS).withColumn("baseline", F.lit("popularity"))
    rev = R.baseline_hit_rates(pairs, R.revenue_list(d.train_lines, d.candidates), KS).withColumn("baseline", F.lit("revenue"))
    return pop.unionByName(rev).select("baseline", "k", "hits", "trials", "hit_rate")


def baseline_hit_at_k(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Hit rates of the popularity and revenue lists over every held candidate of test receipts."""
    return _baselines(UpsellData(spark, tables_dir, list_name))


def nb_upsell_ranking(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """End to end: fit, rank test receipts by expected revenue, compare with the baselines.

    Writes the top-3 table, the open-receipt recommendations and the comparison table; the
    scored test rows are persisted once and shared by all three.
    """
    d = UpsellData(spark, tables_dir, list_name)
    scored = d.scored(_nb(d)).persist()
    out = job_dir(spark, "nb_upsell", tables_dir)
    try:
        write_table(upsell_top3(d, scored), f"{out}/top3")
        write_table(_open_recommendations(d, scored), f"{out}/open_receipts")
        nb = R.hit_rates(R.leave_one_out_ranks(scored), KS).withColumn("method", F.lit("naive_bayes"))
        base = _baselines(d).withColumnRenamed("baseline", "method")
        table = nb.select("method", "k", "hits", "trials", "hit_rate").unionByName(base)
        write_table(table, f"{out}/comparison")
    finally:
        scored.unpersist()
    return read_table(spark, f"{out}/comparison")


def leakage_free_upsell_ranking(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Naive Bayes Hit@K with basket totals that exclude the candidate's own lines."""
    d = UpsellData(spark, tables_dir, list_name, totals="without_target")
    return R.hit_rates(R.leave_one_out_ranks(d.scored(_nb(d))), KS)


# ---------------------------------------------------------------------------------------
# The Naive Bayes chain's results stated as DuckDB SQL (views named after the tables).


def _dataset_sql(list_name: str = DEFAULT_LIST, totals: str = "full", context=NB_CONTEXT) -> str:
    """CTEs: cands, ic, b, ds (candidate datasets), train, test, cls, feat, counts, model,
    scores, prices and scored, as the jobs above define them."""
    if totals == "full":
        tot = "b.cart_size, b.distinct_products, b.total_value"
    else:
        tot = (
            "b.cart_size - coalesce(t.n, 0) as cart_size, b.distinct_products - (coalesce(t.n, 0) > 0)::int as distinct_products, "
            "b.total_value - coalesce(t.v, 0) as total_value"
        )
    ctx_feat = "\n".join(
        f"  union all select candidate, receipt_id, 'context', '{f}' from ds where {f} > 0" for f in context
    )
    ctx_list = ", ".join(f"'{f}'" for f in context)
    bucket = "(('0x' || substr(md5('42:' || b.receipt_id::varchar), 1, 8))::bigint % 10000)"
    return f"""
with cands as (select product_name as candidate, candidate_pos from candidate_lists where list_name = '{list_name}'),
ic as (select receipt_id, product_name, count(*) as n, sum(line_price) as v from receipt_lines
       where receipt_id is not null and product_name is not null group by receipt_id, product_name),
b as (select receipt_id, count(product_name) as cart_size, count(distinct product_name) as distinct_products,
             coalesce(sum(line_price), 0) as total_value, min(receipt_ts) as ts
      from receipt_lines where receipt_id is not null group by receipt_id),
ds as (
  select c.candidate, c.candidate_pos, b.receipt_id,
         case when {bucket} < 2000 then 'test' else 'train' end as split,
         (coalesce(t.n, 0) > 0)::int as label, {tot},
         isodow(b.ts) as day_of_week, hour(b.ts) as hour, coalesce(isodow(b.ts) in (6, 7), false)::int as is_weekend
  from b cross join cands c left join ic t on t.receipt_id = b.receipt_id and t.product_name = c.candidate
  where exists (select 1 from ic o where o.receipt_id = b.receipt_id and o.product_name <> c.candidate)
),
train as (select * from ds where split = 'train'),
test as (select * from ds where split = 'test'),
cls as (select candidate, count(*) as n, sum(label) as n1 from train group by candidate),
feat as (
  select d.candidate, d.receipt_id, 'item' as kind, o.product_name as feature
  from ds d join ic o on o.receipt_id = d.receipt_id and o.product_name <> d.candidate
{ctx_feat}
),
counts as (select f.candidate, f.kind, f.feature, count(*) filter (where d.label = 1) as c1,
                  count(*) filter (where d.label = 0) as c0
           from feat f join train d on d.candidate = f.candidate and d.receipt_id = f.receipt_id group by all),
vocab as (select candidate, kind, feature from counts where kind = 'item'
          union all select candidate, 'context', unnest([{ctx_list}]) from cls),
model as (select v.candidate, v.kind, v.feature, (coalesce(c.c1, 0) + 1.0) / (cls.n1 + 2) as p1,
                 (coalesce(c.c0, 0) + 1.0) / (cls.n - cls.n1 + 2) as p0, cls.n1::double / cls.n as prior
          from vocab v join cls on cls.candidate = v.candidate
          left join counts c on c.candidate = v.candidate and c.kind = v.kind and c.feature = v.feature),
wts as (select candidate, kind, feature, ln(p1 / (1 - p1)) - ln(p0 / (1 - p0)) as w,
               ln((1 - p1) / (1 - p0)) as a, prior from model),
bias as (select candidate, any_value(prior) as prior,
                case when any_value(prior) > 0 and any_value(prior) < 1
                     then ln(any_value(prior) / (1 - any_value(prior))) + sum(a) end as bias
         from wts group by candidate),
zs as (select f.candidate, f.receipt_id, sum(w.w) as s from test t
       join feat f on f.candidate = t.candidate and f.receipt_id = t.receipt_id
       join wts w on w.candidate = f.candidate and w.kind = f.kind and w.feature = f.feature group by all),
scores as (select t.candidate, t.receipt_id,
                  case when bb.prior = 0 then 0.0 when bb.prior = 1 then 1.0
                       else 1 / (1 + exp(-(bb.bias + coalesce(z.s, 0)))) end as probability
           from test t join bias bb on bb.candidate = t.candidate
           left join zs z on z.candidate = t.candidate and z.receipt_id = t.receipt_id),
prices as (select c.candidate, coalesce((select sum(line_price)::double / nullif(count(line_price), 0)
                  from receipt_lines l where l.product_name = c.candidate), 1.0) as price from cands c),
scored as (select s.candidate, s.receipt_id, t.candidate_pos, t.label, s.probability, s.probability * p.price as score
           from scores s join test t on t.candidate = s.candidate and t.receipt_id = s.receipt_id
           join prices p on p.candidate = s.candidate)"""


def _beats_sql(o: str, x: str) -> str:
    near = f"abs({o}.score - {x}.score) <= 1e-12 * greatest(abs({o}.score), abs({x}.score))"
    return f"((not ({near}) and {o}.score > {x}.score) or (({near}) and {o}.candidate_pos < {x}.candidate_pos))"


def _top3_sql(restrict: str = "") -> str:
    return f"""{_dataset_sql()},
el as (select * from scored where label = 0 {restrict}),
rk as (select x.*, 1 + (select count(*) from el o where o.receipt_id = x.receipt_id and {_beats_sql('o', 'x')}) as r from el x),
ranked as (select receipt_id, row_number() over (partition by receipt_id order by r, candidate_pos) as rank,
                  candidate, probability, score from rk)
select receipt_id, rank::int as rank, candidate, probability, score from ranked where rank <= 3"""


_LOO_SQL = f"""{_dataset_sql()},
loo as (select h.receipt_id, h.candidate as held_out,
               (1 + (select count(*) from scored o where o.receipt_id = h.receipt_id and o.label = 0
                     and {_beats_sql('o', 'h')}))::int as rank, h.score
        from scored h where h.label = 1)"""

_HITS_TAIL = """
select k, count(*) filter (where rank <= k) as hits, count(*) as trials,
       coalesce(count(*) filter (where rank <= k)::double / nullif(count(*), 0), 0) as hit_rate
from loo, (values (1), (3), (5)) ks(k) group by k"""

CANDIDATE_NAIVE_BAYES_FIT_SQL = f"{_dataset_sql()}\nselect candidate, kind, feature, p1, p0, prior from model"
CANDIDATE_NAIVE_BAYES_SCORES_SQL = f"{_dataset_sql()}\nselect candidate, receipt_id, probability from scores"
CANDIDATE_LABEL_BALANCE_SQL = f"""{_dataset_sql()}
select c.candidate, s.split, count(d.receipt_id) as n, coalesce(sum(d.label), 0) as positives,
       case when count(d.receipt_id) > 0 then coalesce(sum(d.label), 0)::double / count(d.receipt_id) end as rate
from cands c cross join (values ('train'), ('test'), ('all')) s(split)
left join ds d on d.candidate = c.candidate and (s.split = 'all' or d.split = s.split)
group by c.candidate, s.split"""
TEST_BASKET_UPSELL_TOP3_SQL = _top3_sql()
OPEN_BASKET_RECOMMENDATIONS_SQL = _top3_sql(
    "and receipt_id not in (select receipt_id from receipt_lines where receipt_id is not null "
    "and product_name in (select candidate from cands))"
)
LEAVE_ONE_OUT_RANKS_SQL = f"{_LOO_SQL}\nselect receipt_id, held_out, rank, score from loo"
HIT_AT_K_SQL = _LOO_SQL + _HITS_TAIL
LEAKAGE_FREE_UPSELL_RANKING_SQL = (
    _LOO_SQL.replace(_dataset_sql(), _dataset_sql(totals="without_target")) + _HITS_TAIL
)

_TRAIN_LINES = (
    "(select * from receipt_lines where receipt_id is not null and "
    "(('0x' || substr(md5('42:' || receipt_id::varchar), 1, 8))::bigint % 10000) >= 2000)"
)
_LISTS_SQL = f"""
with cands as (select product_name as candidate, candidate_pos from candidate_lists where list_name = 'dips_a'),
pop as (select c.candidate, c.candidate_pos, count(l.product_name) as lines from cands c
        left join {_TRAIN_LINES} l on l.product_name = c.candidate group by c.candidate, c.candidate_pos),
popr as (select *, (row_number() over (order by lines desc, candidate_pos))::int as rank from pop),
rev as (select product_name as candidate, coalesce(sum(line_price), 0)::decimal(20,2) as revenue
        from {_TRAIN_LINES} l where product_name in (select candidate from cands) group by product_name),
revr as (select *, (row_number() over (order by revenue desc, candidate))::int as rank from rev),
hp as (select distinct receipt_id, product_name as candidate from receipt_lines
       where receipt_id is not null and product_name in (select candidate from cands)
       and (('0x' || substr(md5('42:' || receipt_id::varchar), 1, 8))::bigint % 10000) < 2000)"""
POPULARITY_TOP_K_SQL = _LISTS_SQL + "\nselect candidate, candidate_pos, lines, rank from popr"
REVENUE_TOP_K_SQL = _LISTS_SQL + "\nselect candidate, revenue, rank from revr"
BASELINE_HIT_AT_K_SQL = _LISTS_SQL + """,
bl as (select 'popularity' as baseline, hp.receipt_id, p.rank from hp left join popr p using (candidate)
       union all select 'revenue', hp.receipt_id, r.rank from hp left join revr r using (candidate))
select baseline, k, count(*) filter (where rank <= k) as hits, count(*) as trials,
       coalesce(count(*) filter (where rank <= k)::double / nullif(count(*), 0), 0) as hit_rate
from bl, (values (1), (3), (5)) ks(k) group by baseline, k"""
