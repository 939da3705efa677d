"""Jobs that fit more than one model, over the smallest warehouse folder."""

from helpers import data_dir
from latentspark.jobs import model
from latentspark.jobs.training import training_ratings


def test_fit_on_sample_scores_users_outside_the_sample(spark):
    folder = data_dir("sf0.001")
    row = model.fit_on_sample(spark, folder, fraction=0.5).first()
    assert row["n_rows"] == training_ratings(spark, folder).count()
    assert row["n_sampled"] < row["n_scored"] <= row["n_rows"]
    assert 0 < row["full_rmse"] < 2


def test_one_regularization_is_chosen_by_holdout(spark):
    rows = model.select_reg_by_holdout(spark, data_dir("sf0.001")).collect()
    best = [r for r in rows if r["chosen"]]
    assert len(rows) == len(model.REG_CANDIDATES) and len(best) == 1
    assert best[0]["rmse"] == min(r["rmse"] for r in rows)
