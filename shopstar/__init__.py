"""shopstar: a Spark-native star-schema warehouse for an online shop.

Sources (``shopstar.sources``) read and land the shop tables; ``shopstar.operators`` holds
key checks, repairs and generated keys; ``shopstar.plans`` builds dimensions, facts and
reports; ``shopstar.streaming`` ingests pageview export files as they arrive;
``shopstar.jobs`` runs each job over a folder of source tables.
"""
