"""DataFrame transformations that build contact profiles from raw email and shipment data.

`stages.Stages` composes them into a pipeline for the jobs.
"""
