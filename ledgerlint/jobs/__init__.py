"""Entry points taking (spark, source_folder) and returning a DataFrame, one per job or report."""
