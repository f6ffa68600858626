"""What answers and snapshots tell about learners, questions and options."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlake.functions.metrics import count_true_or_zero, pct_half_up_1dp
from quizlake.functions.quiz import parse_options
from quizlake.functions.text import normalize_text
from quizlake.operators.clean import user_columns


def learner_versions(learners: DataFrame) -> DataFrame:
    """Successive versions of each learner over the snapshots, one snapshot being one ``source_file``.

    A learner's state in a snapshot is its cleaned row, the smallest if several differ. A snapshot without
    the learner changes nothing. ``next_file`` is null for the current version.
    """
    state = F.struct(*user_columns()[1:])
    seen = (learners.where("user_id IS NOT NULL").groupBy("user_id", "source_file").agg(F.min(state).alias("state")))
    order = Window.partitionBy("user_id").orderBy("source_file")
    changed = seen.withColumn("before", F.lag(F.struct("state")).over(order)).where(
        F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("state")))
    return changed.select("user_id", F.row_number().over(order).alias("version"), "state.*", F.col("source_file").alias("first_file"),
                          F.lead("source_file").over(order).alias("next_file"))


def exam_readiness(attempts: DataFrame) -> DataFrame:
    """Exam accuracy by the learner's practice accuracy before the exam, in bands of ten percent.

    Practice is counted per learner and day first. Sums over the earlier days and over the exam's own day
    then give what lies before its start, so that no exam meets single answers of other days.
    """
    answered = (attempts.where("is_correct IS NOT NULL AND answered_at IS NOT NULL")
                .select("user_id", "session_id", "is_correct", "answered_at", normalize_text(F.col("mode")).alias("mode")))
    exams = answered.where("mode = 'exam'").groupBy("user_id", "session_id").agg(
        F.min("answered_at").alias("at"), F.count("*").alias("answers"), count_true_or_zero(F.col("is_correct")).alias("correct"))
    practice = answered.where("mode = 'practice'").groupBy("user_id", F.col("answered_at").alias("at")).agg(
        F.count("*").alias("m"), count_true_or_zero(F.col("is_correct")).alias("p"))
    # At equal times the exam comes first: practice at its start doesn't count.
    events = exams.withColumns({"m": F.lit(0), "p": F.lit(0)}).unionByName(practice, allowMissingColumns=True).withColumns(
        {"day": F.to_date("at"), "later": F.col("answers").isNull()})
    days = events.groupBy("user_id", "day").agg(F.sum("m").alias("day_m"), F.sum("p").alias("day_p"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.coalesce(F.sum("day_m").over(earlier), F.lit(0)).alias("before_m"),
                       F.coalesce(F.sum("day_p").over(earlier), F.lit(0)).alias("before_p"))
    same_day = Window.partitionBy("user_id", "day").orderBy("at", "later").rowsBetween(Window.unboundedPreceding, 0)
    started = (events.withColumns({"m": F.sum("m").over(same_day), "p": F.sum("p").over(same_day)}).where("answers IS NOT NULL")
               .join(days, ["user_id", "day"]).withColumns({"m": F.col("m") + F.col("before_m"), "p": F.col("p") + F.col("before_p")}))
    band = F.expr("CASE WHEN m > 0 THEN CAST(least(10 * ((10 * p) div m), 90) AS INT) END")
    return (started.groupBy(band.alias("practice_band"))
            .agg(F.count("*").alias("exams"), F.sum("answers").alias("answers"), F.sum("correct").alias("correct"))
            .withColumn("accuracy_pct", pct_half_up_1dp("correct", "answers")))


def option_analysis(responses: DataFrame, bank: DataFrame) -> DataFrame:
    """How often each option of a question was chosen, and how its choosers did at the round's other positions.

    An option that nobody chose, or a key whose choosers do badly elsewhere, hints at a faulty question.
    """
    known = bank.where("question_id IS NOT NULL").select("question_id", "answer", parse_options(F.col("options_json")).alias("options"))
    keys = known.where("answer IS NOT NULL").select("question_id", F.col("answer").alias("option"), F.lit(True).alias("is_key")).distinct()
    rows = (responses.select("session_id", "position", "question_id", F.col("chosen").alias("option"))
            .join(known.select("question_id").distinct(), "question_id", "left_semi")
            .join(keys, ["question_id", "option"], "left").withColumn("right", F.coalesce(F.col("is_key").cast("int"), F.lit(0))))
    whole, here = Window.partitionBy("session_id"), Window.partitionBy("session_id", "position")
    rows = rows.withColumns({"others": F.count("*").over(whole) - F.count("*").over(here),
                             "others_correct": F.sum("right").over(whole) - F.sum("right").over(here)})
    chosen = rows.groupBy("question_id", "option").agg(
        F.count("*").alias("chosen"), F.sum("others").alias("others"), F.sum("others_correct").alias("others_correct"))
    offered = (known.where(F.size("options") > 0).join(chosen.select("question_id").distinct(), "question_id", "left_semi")
               .groupBy("question_id").agg(F.max(F.size("options")).alias("n"))
               .select("question_id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("option")))
    none = F.lit(0).cast("long")
    every = (chosen.unionByName(offered.withColumns({"chosen": none, "others": none, "others_correct": none}))
             .groupBy("question_id", "option").agg(*[F.sum(c).alias(c) for c in ("chosen", "others", "others_correct")]))
    return every.join(keys, ["question_id", "option"], "left").select(
        "question_id", "option", F.coalesce("is_key", F.lit(False)).alias("is_key"), "chosen", "others", "others_correct",
        pct_half_up_1dp("others_correct", "others").alias("others_pct"))


def checked_questions(bank: DataFrame) -> DataFrame:
    """``bank`` with ``sound``: whether the quiz can ask the row, having an id, a text, options and a key among them."""
    options = parse_options(F.col("options_json"))
    return bank.withColumns({"options": options, "sound": F.coalesce(
        F.col("question_id").isNotNull() & F.col("question").isNotNull() & (F.col("answer") >= 0)
        & (F.col("answer") < F.size(options)), F.lit(False))})


def question_verdicts(checked: DataFrame) -> DataFrame:
    """Per question: its rows, the sound ones, and whether it may be released.

    A question whose sound rows differ in text, options or key is conflicting: nobody can tell which is right.
    """
    asked = F.when(F.col("sound"), F.struct("question", "options", "answer"))
    verdict = (F.when(F.col("question_id").isNull(), "missing_id").when(F.col("sound_rows") == 0, "broken")
               .when(F.col("least") != F.col("most"), "conflicting").otherwise("released"))
    return (checked.groupBy("question_id").agg(F.count("*").alias("rows"), F.count_if("sound").alias("sound_rows"),
                                               F.min(asked).alias("least"), F.max(asked).alias("most"))
            .select("question_id", verdict.alias("verdict"), "rows", "sound_rows"))


def forecast(answers: DataFrame, cut: str, question_weight: float = 5.0, learner_weight: float = 5.0) -> DataFrame:
    """Probability that each answer from ``cut`` on is correct, learned from the answers before it.

    A question starts from its past share of correct answers, drawn to the overall share as if it had
    ``question_weight`` more answers. One Newton step of a logistic model then moves the odds by how far
    the learner's past answers were above or below expectation; ``learner_weight`` holds back learners
    with few. Questions and learners without a past get the overall share and no shift.
    """
    logit = lambda p: F.log(p / (1 - p))
    past = answers.where(F.col("answered_at") < F.lit(cut).cast("timestamp")).select("user_id", "question_id", F.col("is_correct").cast("int").alias("y"))
    overall = past.agg(((F.sum("y") + 1) / (F.count("*") + 2)).alias("overall"))
    overall = F.coalesce(overall.scalar(), F.lit(0.5))
    questions = past.groupBy("question_id").agg(F.sum("y").alias("c"), F.count("*").alias("n")).select(
        "question_id", ((F.col("c") + question_weight * overall) / (F.col("n") + question_weight)).alias("share"))
    # A learner's answers to one question are added up before the questions' shares are looked up.
    learners = (past.groupBy("user_id", "question_id").agg(F.sum("y").alias("c"), F.count("*").alias("n")).join(questions, "question_id")
                .groupBy("user_id").agg((F.sum(F.col("c") - F.col("n") * F.col("share"))
                                         / (F.sum(F.col("n") * F.col("share") * (1 - F.col("share"))) + learner_weight)).alias("shift")))
    later = answers.where(F.col("answered_at") >= F.lit(cut).cast("timestamp"))
    odds = logit(F.coalesce("share", overall)) + F.coalesce("shift", F.lit(0.0))
    return later.join(questions, "question_id", "left").join(learners, "user_id", "left").select(
        "attempt_id", "user_id", "question_id", "is_correct", (1 / (1 + F.exp(-odds))).alias("probability"))
