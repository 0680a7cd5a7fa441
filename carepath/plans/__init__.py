"""The jobs: DataFrame-in, DataFrame-out builders of the fact table and marts,
and the loads that check and publish them."""
