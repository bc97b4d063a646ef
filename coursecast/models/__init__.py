"""MLlib demand and revenue regression: preprocessing, training, evaluation, saving and scoring."""
