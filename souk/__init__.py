"""souk: marketplace analytics and bulk processing on Spark.

Reports on best sellers, seller revenue, low stock and monthly revenue; prices
carts, applies coupons and turns batches of carts into orders with exact decimal
arithmetic; keeps stock and the inventory ledger current from batch or streaming
changes; and checks keys, value domains and relationships across the tables.
"""
