"""Mail-store jobs and queries: scans, decoding, naive Bayes training and scoring,
verdict files.

The store is a folder tree (``MailStore``): a labelled training tree, two flat
training folders (spam and clean), an inbox to score. Its files come as rows
of a table shaped like Spark's ``binaryFile`` source (``mail_files``), so the
same jobs run on a folder read with ``sources.mailstore.read_folder``.

The functions of ``(spark, folder)`` read the tables of a folder. Jobs that
save a model or verdict lines take the places as ``model_dir`` and
``output_dir``; without them they write under the session's checkpoint root.
Verdict lines are only ever added to an output, and a saved model is never
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions import html as H
from mailsieve.functions import text as T
from mailsieve.functions.decode import subject_body as split_subject
from mailsieve.operators import bayes, language, verdicts
from mailsieve.operators.cleaners import nb_score_tokens, with_nb_train_tokens
from mailsieve.session import bounded_rows, materialize, path_exists, scratch_path
from mailsieve.sources import mailstore as M
from mailsieve.sources import models, versions
from mailsieve.sources.tables import Tables

STORE_ROOT = "file:/data/mailstore"


@dataclass(frozen=True)
class MailStore:
    """Folder layout of a mail store, and whether encodings other than UTF and Western European are to be guessed."""

    root: str = STORE_ROOT
    guess_charsets: bool = False

    @property
    def labelled(self) -> str:
        return f"{self.root}/labelled"

    @property
    def spam(self) -> str:
        return f"{self.root}/spam_path"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_path"

    @property
    def inbox(self) -> str:
        return f"{self.root}/inbox"


STORE = MailStore()


# ---------------------------------------------------------------- scans

def scan_labelled_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled training files with the label taken from the folder name."""
    f = M.labelled_tree(Tables(spark, folder).mail_files.select("path", "length"), STORE.labelled)
    return f.select("path", "label", "file_name", "length")


def flat_training_files(files: DataFrame, store: MailStore = STORE) -> DataFrame:
    """Files of the spam folder (label 1) and the clean folder (label 0)."""
    spam = M.flat_folder(files, store.spam).withColumn("label", F.lit(1))
    clean = M.flat_folder(files, store.clean).withColumn("label", F.lit(0))
    return spam.unionByName(clean)


def scan_flat_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the two flat training folders with their numeric class."""
    f = flat_training_files(Tables(spark, folder).mail_files.select("path"))
    return f.select("path", "file_name", "label")


def scan_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Files to score: the inbox root and its direct subfolders."""
    f = M.inbox(Tables(spark, folder).mail_files.select("path", "length"), STORE.inbox)
    return f.select("path", "folder", "file_name", "length")


SCAN_LABELLED_TREE_SQL = f"""
SELECT path, regexp_extract(path, '^{STORE.labelled}/([^/]+)/[^/]+$', 1) AS label,
       regexp_extract(path, '([^/]*)$', 1) AS file_name, length
FROM mail_files WHERE regexp_full_match(path, '{STORE.labelled}/[^/]+/[^/]+')
"""
SCAN_FLAT_FOLDERS_SQL = f"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       CASE WHEN starts_with(path, '{STORE.spam}/') THEN 1 ELSE 0 END AS label
FROM mail_files WHERE regexp_full_match(path, '({STORE.spam}|{STORE.clean})/[^/]+')
"""
SCAN_INBOX_SQL = f"""
SELECT path, coalesce(regexp_extract(path, '^{STORE.inbox}/([^/]+)/[^/]+$', 1), '') AS folder,
       regexp_extract(path, '([^/]*)$', 1) AS file_name, length
FROM mail_files WHERE regexp_full_match(path, '{STORE.inbox}/([^/]+/)?[^/]+')
"""


def verdict_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Base names shared by several inbox files."""
    f = M.inbox(Tables(spark, folder).mail_files.select("path"), STORE.inbox)
    return verdicts.name_collisions(f)


VERDICT_NAME_COLLISIONS_SQL = f"""
WITH s AS ({SCAN_INBOX_SQL})
SELECT file_name, count(*) AS n_files, array_to_string(list_sort(list_distinct(list(folder))), ' ; ') AS folders
FROM s GROUP BY file_name HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- decoding and text rules

def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return M.with_text(Tables(spark, folder).mail_files.select("path", "content"))


def decode_mail_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text and encoding of every mail file."""
    return _decoded(spark, folder).select("path", "encoding", "text")


def decode_utf8_lossy(spark: SparkSession, folder: str) -> DataFrame:
    """Every mail file read as UTF-8 with invalid bytes dropped."""
    return M.with_lossy_text(Tables(spark, folder).mail_files.select("path", "content")).select("path", "text")


def subject_body(spark: SparkSession, folder: str) -> DataFrame:
    """First line, rest, and both rejoined with one blank."""
    d = _decoded(spark, folder).select("path", split_subject("text").alias("s"))
    return d.select("path", "s.subject", "s.body", "s.joined")


def drop_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Mail files whose text holds something other than white space."""
    d = _decoded(spark, folder)
    return d.where(T.has_content("text")).select("path", F.length("text").cast("bigint").alias("n_chars"))


def is_html(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each mail text holds a start tag."""
    return _decoded(spark, folder).select("path", H.is_html("text").alias("is_html"))


def has_angle_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each mail text holds both '<' and '>'."""
    return _decoded(spark, folder).select("path", H.has_angle_brackets("text").alias("flag"))


def remove_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased mail text without URLs."""
    return _decoded(spark, folder).select("path", T.remove_urls(T.lower("text")).alias("text"))


def remove_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased mail text without URLs and e-mail addresses."""
    return _decoded(spark, folder).select("path", T.remove_emails(T.remove_urls(T.lower("text"))).alias("text"))


def _count_if(c):
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def training_input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per label folder of the training tree: files, blanks, encodings, HTML, bytes."""
    f = M.labelled_tree(Tables(spark, folder).mail_files.select("path", "length", "content"), STORE.labelled)
    d = M.with_text(f)
    return d.groupBy("label").agg(
        F.count("*").alias("n_files"),
        _count_if(~T.has_content("text")).alias("n_blank"),
        _count_if(F.col("encoding") == "utf-16").alias("n_utf16"),
        _count_if(F.col("encoding") == "iso-8859-1").alias("n_single_byte"),
        _count_if(H.is_html("text")).alias("n_html"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


def class_counts(files: DataFrame, store: MailStore = STORE) -> DataFrame:
    """label (1 spam, 0 clean), n: flat-folder files with non-empty decoded text."""
    f = M.with_text(flat_training_files(files.select("path", "content"), store), encoding_col=None)
    counted = f.where(F.col("text") != "").groupBy("label").agg(F.count("*").alias("n"))
    both = files.sparkSession.createDataFrame([(1,), (0,)], "label int")
    return both.join(counted, "label", "left").select("label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def require_both_classes(counts: DataFrame) -> None:
    """Raise ``ValueError`` naming the class that has no rows."""
    rows = {r["label"]: r["n"] for r in bounded_rows(counts, 10, "class counts")}
    for label, name in ((1, "spam"), (0, "clean")):
        if rows.get(label, 0) == 0:
            raise ValueError(f"no {name} rows (label {label}): training needs both classes")


def require_both_classes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class of the flat training folders."""
    return class_counts(Tables(spark, folder).mail_files)


# ---------------------------------------------------------------- naive Bayes jobs

def labelled_texts(files: DataFrame, store: MailStore = STORE) -> DataFrame:
    """path, label, text of the non-blank files of the labelled tree; an error if there is none."""
    tree = M.labelled_tree(files.select("path", "content"), store.labelled)
    if not tree.limit(1).collect():
        raise FileNotFoundError(f"no labelled training tree under {store.labelled}")
    d = M.with_text(tree, encoding_col=None, guess=store.guess_charsets).where(T.has_content("text"))
    return d.select("path", "label", "text")


def training_documents(files: DataFrame, stop_words: DataFrame, store: MailStore = STORE) -> DataFrame:
    """path, label, tokens of the non-blank files of the labelled tree."""
    lists = language.StopLists.from_table(stop_words)
    return with_nb_train_tokens(labelled_texts(files, store), lists).select("path", "label", "tokens")


def train_nb(files: DataFrame, stop_words: DataFrame, model_dir: str, store: MailStore = STORE) -> bayes.NaiveBayesModel:
    """Train the naive Bayes model on the labelled tree and save its two tables."""
    stats = materialize(bayes.training_statistics(training_documents(files, stop_words, store)))
    model = bayes.fit(stats)
    models.save_nb_model(model, model_dir)
    return models.load_nb_model(files.sparkSession, model_dir)


def nb_train_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Train on the labelled tree; returns the saved word table (label, word, log_prob)."""
    t = Tables(spark, folder)
    model = train_nb(t.mail_files, t.stop_words, model_dir or scratch_path(spark, "nb-model"))
    return model.words.select("label", "word", "log_prob")


def inbox_documents(files: DataFrame, store: MailStore = STORE) -> DataFrame:
    """path, folder, file_name, tokens of the non-blank inbox files (scoring cleaner)."""
    f = M.inbox(files.select("path", "content"), store.inbox)
    d = M.with_text(f, encoding_col=None, guess=store.guess_charsets).where(T.has_content("text"))
    return d.select("path", "folder", "file_name", nb_score_tokens("text").alias("tokens"))


def score_inbox(files: DataFrame, model: bayes.NaiveBayesModel, store: MailStore = STORE) -> DataFrame:
    """path, folder, file_name, label, verdict, line for each scored inbox file."""
    # Written once: the content column is read and decoded in one pass, not
    # once per branch of the scoring plan.
    docs = materialize(inbox_documents(files, store), "inbox-tokens")
    pred = bayes.classify(docs.select("path", "tokens"), model, id_col="path")
    v = bayes.verdict(F.col("predicted"))
    return docs.select("path", "folder", "file_name").join(pred, "path").select(
        "path", "folder", "file_name", F.col("predicted").alias("label"), v.alias("verdict"),
        verdicts.verdict_line(F.col("file_name"), v).alias("line"),
    )


def write_lines(df: DataFrame, output_dir: str) -> None:
    """Add verdict lines (UTF-8, one per line) as text files to an output, new or not."""
    df.select("line").write.mode("append").text(versions.current(df.sparkSession, output_dir) or output_dir)


def replace_lines(df: DataFrame, output_dir: str) -> None:
    """Put verdict lines in the place of all lines that the output holds so far."""
    with versions.next_version(df.sparkSession, output_dir) as folder:
        df.select("line").write.text(folder)


def read_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The verdict lines that an output holds now, as ``line``."""
    return spark.read.text(versions.current(spark, output_dir) or output_dir).select(F.col("value").alias("line"))


def listed_names(verdict_lines: DataFrame, prefix: str, output_dir: str | None = None) -> DataFrame:
    """file_name: names with a valid line in the outputs starting with ``prefix``, or in ``output_dir`` if it exists."""
    spark = verdict_lines.sparkSession
    parsed = verdicts.parse_lines(verdict_lines).where(F.col("output_name").startswith(prefix))
    if output_dir and path_exists(spark, output_dir):
        own = read_lines(spark, output_dir).select(
            F.lit(prefix).alias("output_name"), F.lit(0).cast("bigint").alias("line_no"), "line")
        parsed = parsed.unionByName(verdicts.parse_lines(own))
    return parsed.where("valid").select(F.col("name").alias("file_name")).distinct()


def unlisted_files(files: DataFrame, done: DataFrame) -> DataFrame:
    """Files whose base name is not among ``done`` (file_name)."""
    return files.withColumn("file_name", M.file_name()).join(done, "file_name", "left_anti").drop("file_name")


def _stage(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared folder and read it back (cuts lineage)."""
    return materialize(df, name)


def nb_score_job(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Score the inbox with the saved model tables and append verdict lines."""
    t = Tables(spark, folder)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    scored = _stage(score_inbox(t.mail_files, model), "nb-verdicts")
    write_lines(scored, output_dir or scratch_path(spark, "nb-verdict-lines"))
    return scored.select("path", "file_name", "verdict", "line")


def spam_share_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Share of spam verdicts per inbox folder under the saved model."""
    t = Tables(spark, folder)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    s = score_inbox(t.mail_files, model)
    g = s.groupBy("folder").agg(
        F.count("*").alias("n_files"),
        F.sum(F.when(F.col("verdict") == "inf", 1).otherwise(0)).cast("bigint").alias("n_inf"),
    )
    return g.select("folder", "n_files", "n_inf", (F.col("n_inf") / F.col("n_files")).alias("share"))


def nb_end_to_end(spark: SparkSession, folder: str, model_dir: str | None = None,
                  output_dir: str | None = None) -> DataFrame:
    """Train on the labelled tree, score the inbox with that model, write both."""
    t = Tables(spark, folder)
    model = train_nb(t.mail_files, t.stop_words, model_dir or scratch_path(spark, "nb-model"))
    scored = _stage(score_inbox(t.mail_files, model), "nb-verdicts")
    write_lines(scored, output_dir or scratch_path(spark, "nb-verdict-lines"))
    return scored.select("path", "file_name", "label", "verdict")


def nb_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage and probability mass per class of the saved model."""
    t = Tables(spark, folder)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    return bayes.check_model(model.classes, model.words)


NB_MODEL_CHECK_SQL = """
WITH v AS (SELECT count(DISTINCT word) AS nv FROM nb_model_words),
w AS (SELECT label, count(DISTINCT word) AS n_words, sum(exp(log_prob)) AS mass FROM nb_model_words GROUP BY label)
SELECT coalesce(c.label, w.label) AS label, coalesce(w.n_words, 0) AS n_words,
       (SELECT nv FROM v) - coalesce(w.n_words, 0) AS n_missing, coalesce(w.mass, 0) AS mass, exp(c.log_prior) AS prior
FROM nb_model_classes c FULL JOIN w ON w.label = c.label
"""


def top_indicative_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words of the saved model that most favour spam over clean mail."""
    return bayes.top_indicative_words(Tables(spark, folder).nb_model_words)


TOP_INDICATIVE_WORDS_SQL = """
WITH p AS (SELECT word, max(log_prob) FILTER (WHERE label = 'Spam') AS s,
                  max(log_prob) FILTER (WHERE label = 'Clean') AS c FROM nb_model_words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY s - c DESC, word) AS INTEGER) AS rank, word, s - c AS ratio
FROM p WHERE s IS NOT NULL AND c IS NOT NULL ORDER BY s - c DESC, word LIMIT 20
"""


def approx_vocab_size(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct training words per label and over all labels ('*').

    One HyperLogLog sketch per label; the '*' estimate is the union of the
    label sketches, so the tokens are read once and never shuffled whole.
    """
    t = Tables(spark, folder)
    docs = training_documents(t.mail_files, t.stop_words)
    sketches = T.exploded(docs, "label", "tokens", "w").groupBy("label").agg(
        F.hll_sketch_agg("w", 14).alias("sk")
    )
    sketches = materialize(sketches)
    per_label = sketches.select("label", F.hll_sketch_estimate("sk").cast("bigint").alias("approx_words"))
    total = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("bigint").alias("approx_words")).select(
        F.lit("*").alias("label"), "approx_words"
    )
    return per_label.unionByName(total)


# ---------------------------------------------------------------- verdict files

def parse_verdict_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed verdict lines; invalid ones are also written to a quarantine table."""
    parsed = _stage(verdicts.parse_lines(Tables(spark, folder).verdict_lines), "verdict-lines")
    parsed.where(~F.col("valid")).write.parquet(scratch_path(spark, "verdict-quarantine"))
    return parsed


_PARSE_SQL = """
WITH l AS (SELECT output_name, line_no, regexp_replace(line, '\\r$', '') AS l FROM verdict_lines),
p AS (SELECT output_name, line_no, l,
             CASE WHEN l = '' THEN 'empty' WHEN strpos(l, '|') = 0 THEN 'no_bar'
                  WHEN regexp_extract(l, '^(.*)\\|[^|]*$', 1) = '' THEN 'no_name'
                  WHEN regexp_extract(l, '\\|([^|]*)$', 1) NOT IN ('inf', 'cln') THEN 'bad_verdict' END AS reason
      FROM l)
SELECT output_name, line_no,
       CASE WHEN reason IS NULL THEN regexp_extract(l, '^(.*)\\|[^|]*$', 1) END AS name,
       CASE WHEN reason IS NULL THEN regexp_extract(l, '\\|([^|]*)$', 1) END AS verdict,
       reason IS NULL AS valid, reason
FROM p"""
PARSE_VERDICT_LINES_SQL = _PARSE_SQL


def compare_verdict_files(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes against support-vector verdicts for the same names."""
    return verdicts.compare_runs(verdicts.parse_lines(Tables(spark, folder).verdict_lines))


COMPARE_VERDICT_FILES_SQL = f"""
WITH v AS ({_PARSE_SQL}),
nb AS (SELECT name, arg_max(verdict, (output_name, line_no)) AS nb_verdict FROM v
       WHERE valid AND starts_with(output_name, 'verdicts_nb_') GROUP BY name),
sv AS (SELECT name, arg_max(verdict, (output_name, line_no)) AS svc_verdict FROM v
       WHERE valid AND starts_with(output_name, 'verdicts_svc_') GROUP BY name)
SELECT name, nb_verdict, svc_verdict, nb_verdict = svc_verdict AS agree FROM nb JOIN sv USING (name)
"""


def resume_scoring(files: DataFrame, model: bayes.NaiveBayesModel, verdict_lines: DataFrame,
                   output_prefix: str = "verdicts_nb_", output_dir: str | None = None,
                   store: MailStore = STORE) -> DataFrame:
    """Verdicts of the inbox files whose base name no earlier naive Bayes verdict line lists."""
    todo = unlisted_files(M.inbox(files.select("path", "content"), store.inbox).select("path", "content"),
                          listed_names(verdict_lines, output_prefix, output_dir))
    return score_inbox(todo, model, store).select("path", "file_name", "verdict", "line")


def nb_score_resume(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Score only inbox files that the verdict lines so far do not list; add their lines to the output."""
    t = Tables(spark, folder)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    fresh = _stage(resume_scoring(t.mail_files, model, t.verdict_lines, output_dir=output_dir), "nb-resume")
    write_lines(fresh, output_dir or scratch_path(spark, "nb-verdict-lines"))
    return fresh


def verdict_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """name, verdict: the latest verdict of each name in a table kept by ``verdict_merge``."""
    last = F.max_by("verdict", "merge_no")
    return spark.read.parquet(table_dir).groupBy("name").agg(last.alias("verdict"))


def verdict_merge(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Upsert fresh naive Bayes verdicts into the verdicts of earlier files.

    With ``table_dir`` the merged table is kept there from run to run: the
    first merge starts from the verdict lines, later ones from the table. Each
    adds only new and changed verdicts, so a repeated merge adds none;
    ``verdict_table`` reads the current state.
    """
    t = Tables(spark, folder)
    model = models.load_nb_tables(spark, t.path("nb_model_classes"), t.path("nb_model_words"))
    kept = table_dir is not None and path_exists(spark, table_dir)
    old = verdict_table(spark, table_dir) if kept else verdicts.latest_per_name(verdicts.parse_lines(t.verdict_lines))
    merged = _stage(verdicts.merge(old, score_inbox(t.mail_files, model)), "verdict-table")
    if table_dir is not None:
        merge_no, rows = 0, merged
        if kept:
            merge_no = spark.read.parquet(table_dir).agg(F.max("merge_no")).first()[0] + 1
            rows = merged.join(_stage(old, "verdicts-before").select(F.col("name").alias("file_name"), "verdict"),
                               ["file_name", "verdict"], "left_anti")
        rows.select(F.col("file_name").alias("name"), "verdict", F.lit(merge_no).cast("bigint").alias("merge_no")) \
            .write.mode("append").parquet(table_dir)
    return merged
