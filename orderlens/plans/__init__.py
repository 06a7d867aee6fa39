"""Ready-to-run queries over a folder of tables.

Each public function takes a SparkSession and the folder that holds the Parquet
tables (``pedidos``, ``pagamentos``, ``pedidos_csv``, ``pagamentos_json``) and
returns the query's result as a DataFrame. Jobs that write tables write them under
a path the caller gives, or under the cluster's shared checkpoint folder, and
return what they wrote.
"""
