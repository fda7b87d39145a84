"""Field sales reports built on the warehouse.

Reports read the fact table as is, so payments duplicated by join fan-out during the load count once per row.
They aggregate the fact table before joining surgeons, ranking or comparing with prior periods.
"""
