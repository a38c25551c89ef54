"""forkyard: a Spark warehouse for an order-and-delivery business.

Raw feeds from a document store (orders, restaurants, users), a delivery API
(couriers, deliveries) and a loyalty database (bonus outbox, bonus users, ranks)
are staged, merged into slowly changing dimensions and facts, checked, and
summarised into two money marts: daily restaurant settlements and monthly
courier payouts.  Every step is a function over DataFrames.
"""

__all__ = ["schemas"]
