"""Jobs that train and evaluate models on a time-based split of the email data.

Each job trains on messages sent before `holdout_start`, saves its model to `output`, scores the
holdout set with the saved model, and reports evaluation metrics.
"""
