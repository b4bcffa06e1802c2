"""Catalog of the jobs: name -> (function of (spark, data_dir), reference SQL or None).

The reference SQL, where a job has one, is a DuckDB statement over the input tables registered as views
under their own names; it states what the job returns and is what the tests compare against.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import (clustering, fares, glyphs, images, indicators, movies, passengers, photos, retail, reviews,
                          sales, survival)
from quarry.streaming import shop as shop_streams
from quarry.streaming import uploads as upload_streams


class Job(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None
    doc: str


JOBS: dict[str, Job] = {
    "clean_customers": Job(retail.clean_customers, retail.CLEAN_CUSTOMERS_SQL,
                           "Newest version per customer, ids required, e-mails validated, times parsed."),
    "clean_orders": Job(retail.clean_orders, retail.CLEAN_ORDERS_SQL,
                        "Newest version per order, known customers only, status normalised."),
    "clean_products": Job(retail.clean_products, retail.CLEAN_PRODUCTS_SQL,
                          "First row per product in file order, negative prices nulled."),
    "clean_order_items": Job(retail.clean_order_items, retail.CLEAN_ORDER_ITEMS_SQL,
                             "First row per order line, parents checked against the raw tables."),
    "clean_order_items_cascade": Job(retail.clean_order_items_cascade,
                                     retail.CLEAN_ORDER_ITEMS_CASCADE_SQL,
                                     "Order lines checked against the cleaned parents."),
    "customer_order_summary": Job(retail.customer_order_summary, retail.CUSTOMER_ORDER_SUMMARY_SQL,
                                  "Per customer: completed orders, items, spend, first/last order, lifetime."),
    "customer_order_summary_all_keys": Job(retail.customer_order_summary_all_keys,
                                           retail.CUSTOMER_ORDER_SUMMARY_ALL_KEYS_SQL,
                                           "Customer summary keeping NULL e-mail or country."),
    "product_sales_summary": Job(retail.product_sales_summary, retail.PRODUCT_SALES_SUMMARY_SQL,
                                 "Per product: quantity sold and revenue on completed orders."),
    "daily_orders_summary": Job(retail.daily_orders_summary, retail.DAILY_ORDERS_SUMMARY_SQL,
                                "Per day: completed orders with lines, units and revenue."),
    "etl_quality_report": Job(retail.etl_quality_report, retail.ETL_QUALITY_REPORT_SQL,
                              "What each cleaning rule found, per table and rule."),
    "orphan_rows": Job(retail.orphan_rows, retail.ORPHAN_ROWS_SQL,
                       "Raw child rows whose foreign key has no parent."),
    "order_status_counts": Job(retail.order_status_counts, retail.ORDER_STATUS_COUNTS_SQL,
                               "Distribution of normalised order statuses."),
    "energy_table_clean": Job(indicators.energy_table_clean, indicators.ENERGY_TABLE_CLEAN_SQL,
                              "Typed energy table: preamble and footnotes cut, numbers coerced, names cleaned."),
    "reconcile_indicators": Job(indicators.reconcile_indicators, indicators.RECONCILE_INDICATORS_SQL,
                                "Top ranked countries joined with energy figures and GDP 2006-2015."),
    "top15_avg_gdp": Job(indicators.top15_avg_gdp, indicators.TOP15_AVG_GDP_SQL,
                         "Average GDP 2006-2015 per reconciled country, ranked."),
    "gdp_change_sixth": Job(indicators.gdp_change_sixth, indicators.GDP_CHANGE_SIXTH_SQL,
                            "GDP change 2006-2015 of the country with the sixth largest average GDP."),
    "max_self_citation_ratio": Job(indicators.max_self_citation_ratio,
                                   indicators.MAX_SELF_CITATION_RATIO_SQL,
                                   "Country with the highest self-citation share."),
    "third_largest_population": Job(indicators.third_largest_population,
                                    indicators.THIRD_LARGEST_POPULATION_SQL,
                                    "Third most populous reconciled country (supply / supply per head)."),
    "citable_docs_energy_corr": Job(indicators.citable_docs_energy_corr,
                                    indicators.CITABLE_DOCS_ENERGY_CORR_SQL,
                                    "Correlation of citable documents per head and energy per head."),
    "region_population_stats": Job(indicators.region_population_stats,
                                   indicators.REGION_POPULATION_STATS_SQL,
                                   "Per region: countries and sum, mean, std of estimated population."),
    "gdp_year_range_long": Job(indicators.gdp_year_range_long, indicators.GDP_YEAR_RANGE_LONG_SQL,
                               "GDP 2006-2015, columns chosen from the schema, one row per year."),
    "passenger_null_profile": Job(passengers.passenger_null_profile, passengers.PASSENGER_NULL_PROFILE_SQL,
                                  "Per column and dataset: type, non-null count, whether nulls occur."),
    "passenger_describe": Job(passengers.passenger_describe, passengers.PASSENGER_DESCRIBE_SQL,
                              "Summary statistics with exact quartiles of the numeric columns."),
    "passenger_value_counts": Job(passengers.passenger_value_counts, passengers.PASSENGER_VALUE_COUNTS_SQL,
                                  "Frequency of each categorical value per dataset."),
    "survival_rate_by_family_size": Job(passengers.survival_rate_by_family_size,
                                        passengers.SURVIVAL_RATE_BY_FAMILY_SIZE_SQL,
                                        "Survival rate by number of relatives aboard."),
    "passenger_features": Job(passengers.passenger_features, passengers.PASSENGER_FEATURES_SQL,
                              "Model-ready features fitted on training rows."),
    "passenger_pair_density": Job(passengers.passenger_pair_density, passengers.PASSENGER_PAIR_DENSITY_SQL,
                                  "Binned counts per survival class for each pair of numeric features."),
    "passenger_feature_grid": Job(passengers.passenger_feature_grid, passengers.PASSENGER_FEATURE_GRID_SQL,
                                  "Regular 300 x 300 grid over the padded age and fare range."),
    "fare_cost_and_gradient": Job(fares.fare_cost_and_gradient, fares.FARE_COST_AND_GRADIENT_SQL,
                                  "Cost and gradient of a linear fare model at fixed parameters."),
    "fare_regression_ols": Job(fares.fare_regression_ols, None,
                               "Least-squares fare model coefficients."),
    "fare_regression_gd": Job(fares.fare_regression_gd, None,
                              "Fare model fitted by full-batch gradient descent on standardized features."),
    "fare_regression_r2": Job(fares.fare_regression_r2, None,
                              "R^2 of the least-squares fare model on train and test rows."),
    "weighted_rating_top_movies": Job(movies.weighted_rating_top_movies, movies.WEIGHTED_RATING_TOP_MOVIES_SQL,
                                      "Top 20 movies by vote-weighted rating."),
    "vote_count_quantiles": Job(movies.vote_count_quantiles, movies.VOTE_COUNT_QUANTILES_SQL,
                                "Exact quantiles of vote counts."),
    "vote_count_quantiles_approx": Job(movies.vote_count_quantiles_approx, None,
                                       "Vote-count quantiles with bounded rank error, one pass."),
    "movie_tfidf_vocabulary": Job(movies.movie_tfidf_vocabulary, movies.MOVIE_TFIDF_VOCABULARY_SQL,
                                  "Overview vocabulary with document frequency and smoothed idf."),
    "movie_tfidf_vectors": Job(movies.movie_tfidf_vectors, movies.MOVIE_TFIDF_VECTORS_SQL,
                               "Unit-length TF-IDF vector per movie as sparse rows."),
    "similar_movie_pairs": Job(movies.similar_movie_pairs, movies.SIMILAR_MOVIE_PAIRS_SQL,
                               "All movie pairs with overview cosine similarity >= 0.5."),
    "movie_recommendations": Job(movies.movie_recommendations, movies.MOVIE_RECOMMENDATIONS_SQL,
                                 "Ten most similar movies for every movie."),
    "recommend_for_title": Job(movies.recommend_for_title, movies.RECOMMEND_FOR_TITLE_SQL,
                               "Ten most similar movies to one title."),
    "movie_sample": Job(movies.movie_sample, None, "A few random movies, repeatable by seed."),
    "review_corpus": Job(reviews.review_corpus, None,
                         "Polarity snippet lines decoded and split into labelled pieces."),
    "review_split": Job(reviews.review_split, None, "Seeded stratified train/test split of the pieces."),
    "review_term_stats": Job(reviews.review_term_stats, None,
                             "Review vocabulary (min document frequency 2) with smoothed idf."),
    "review_extreme_terms": Job(reviews.review_extreme_terms, None,
                                "Ten least and ten most distinctive terms by highest TF-IDF weight."),
    "sentiment_tfidf_logistic": Job(reviews.sentiment_tfidf_logistic, None,
                                    "TF-IDF logistic sentiment classifier with holdout metrics."),
    "glyph_clean": Job(glyphs.glyph_clean, glyphs.GLYPH_CLEAN_SQL,
                       "Valid letter images with pixels scaled to [0, 1]."),
    "glyph_quarantine": Job(glyphs.glyph_quarantine, None,
                            "Invalid letter images with the first rule they fail."),
    "glyph_split": Job(glyphs.glyph_split, None, "Seeded exact 80/20 split of valid images."),
    "glyph_batches": Job(glyphs.glyph_batches, None,
                         "Shuffled mini-batches of 32 training images for each of ten epochs."),
    "glyph_mlp_adam": Job(glyphs.glyph_mlp_adam, None,
                          "Two-hidden-layer network trained with Adam; per-epoch loss and accuracy."),
    "glyph_mlp_lbfgs": Job(glyphs.glyph_mlp_lbfgs, None,
                           "Full-batch L-BFGS network with strong L2; train and test accuracy."),
    "glyph_logistic_multiclass": Job(glyphs.glyph_logistic_multiclass, None,
                                     "Softmax regression over pixels; train and test accuracy."),
    "glyph_confusion_matrix": Job(glyphs.glyph_confusion_matrix, None,
                                  "Actual versus predicted letters on test images, all 676 cells."),
    "glyph_prediction_sample": Job(glyphs.glyph_prediction_sample, None,
                                   "Fifteen random test images with true and predicted letters."),
    "survival_logistic": Job(survival.survival_logistic, None,
                             "L2 logistic survival model with holdout accuracy, precision, recall, F1."),
    "survival_confusion_matrix": Job(survival.survival_confusion_matrix, None,
                                     "Holdout actual versus predicted survival, zero cells included."),
    "survival_gradient_boosting": Job(survival.survival_gradient_boosting, None,
                                      "Stochastic gradient-boosted trees scored on a holdout."),
    "survival_newton_boosting": Job(survival.survival_newton_boosting, None,
                                    "Second-order boosted trees scored on a holdout."),
    "survival_tree_nodes": Job(survival.survival_tree_nodes, None,
                               "Depth-3 entropy tree as a node table with class counts."),
    "survival_feature_importances": Job(survival.survival_feature_importances, None,
                                        "Impurity importance per feature in a 300-tree forest."),
    "survival_grid_search": Job(survival.survival_grid_search, None,
                                "Forest size and depth chosen by 5-fold cross-validated accuracy."),
    "survival_cross_val": Job(survival.survival_cross_val, None,
                              "Five-fold stratified cross-validated accuracy of a scaled logistic model."),
    "survival_score_grid": Job(survival.survival_score_grid, None,
                               "Logistic decision margin over the age-fare grid, raw and scaled."),
    "kmeans_one_step": Job(clustering.kmeans_one_step, clustering.KMEANS_ONE_STEP_SQL,
                           "One k-means step from the first five points."),
    "kmeans_lloyd": Job(clustering.kmeans_lloyd, None,
                        "k-means from fixed centroids until the cost stops falling or 20 steps."),
    "kmeans_best_of_n": Job(clustering.kmeans_best_of_n, None,
                            "Best of 100 seeded k-means restarts, one consistent run."),
    "kmeans_fit": Job(clustering.kmeans_fit, None, "Seeded k-means labels of passengers, five clusters."),
    "elbow_curve": Job(clustering.elbow_curve, None, "Within-cluster squared distance for k = 1..10."),
    "customer_segments": Job(clustering.customer_segments, None,
                             "Five k-means customer segments by order count and spend."),
    "dbscan_points": Job(clustering.dbscan_points, None, "Density clusters of passengers by age and fare."),
    "dbscan_summary": Job(clustering.dbscan_summary, None, "Counts of clusters, noise, core and border points."),
    "single_linkage": Job(clustering.single_linkage, None,
                          "Passengers merged by their closest ages and fares until five groups are left."),
    "list_image_members": Job(images.list_image_members, images.LIST_IMAGE_MEMBERS_SQL,
                              "File members of uploaded archives with their sizes."),
    "person_detections": Job(images.person_detections, images.PERSON_DETECTIONS_SQL,
                             "Logged person boxes above the confidence threshold."),
    "images_with_people": Job(images.images_with_people, images.IMAGES_WITH_PEOPLE_SQL,
                              "Images with at least one confident person, with the count."),
    "detection_annotations": Job(images.detection_annotations, images.DETECTION_ANNOTATIONS_SQL,
                                 "Integer corners, caption and caption anchor per kept person box."),
    "detect_archives": Job(images.detect_archives, images.DETECT_ARCHIVES_SQL,
                           "Whole upload job: output archives and the manifest of kept images."),
    "pack_result_archives": Job(images.pack_result_archives, None,
                                "One ZIP per upload with its matching images, verified by reading back."),
    "retail_etl_load": Job(retail.retail_etl_load, None,
                           "Clean the shop exports, build the summaries, replace seven tables."),
    "order_items_stream_clean": Job(shop_streams.order_items_stream_clean, retail.CLEAN_ORDER_ITEMS_SQL,
                                    "Order lines cleaned as they stream in, each accepted line once."),
    "daily_orders_stream": Job(shop_streams.daily_orders_stream, retail.DAILY_ORDERS_SUMMARY_SQL,
                               "Daily summary kept current while orders and lines stream in."),
    "people_per_archive_stream": Job(upload_streams.people_per_archive_stream, None,
                                     "Running per-archive counts of members, images with people, people."),
    "similar_movie_pairs_approx": Job(movies.similar_movie_pairs_approx, None,
                                      "Similar movie pairs from a bounded rare-term prefix; exact scores."),
    "review_token_encoding": Job(reviews.review_token_encoding, None,
                                 "Subword ids and attention mask per snippet, cut or padded to 128."),
    "review_batch_inference": Job(reviews.review_batch_inference, None,
                                  "Every snippet (first 512 characters) scored by a supplied text model."),
    "sentiment_model_comparison": Job(reviews.sentiment_model_comparison, None,
                                      "Side-by-side test metrics and row counts of the sentiment models."),
    "country_sales_summary": Job(sales.country_sales_summary, sales.COUNTRY_SALES_SUMMARY_SQL,
                                 "Customers, completed orders and revenue per country."),
    "seasonal_orders_summary": Job(sales.seasonal_orders_summary, sales.SEASONAL_ORDERS_SUMMARY_SQL,
                                   "Monthly, quarterly and yearly sales beside the year before."),
    "signup_cohort_activity": Job(sales.signup_cohort_activity, sales.SIGNUP_COHORT_ACTIVITY_SQL,
                                  "Customers of each joining month who still buy in later months."),
    "products_bought_together": Job(sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL,
                                    "Product pairs in one order, with their lift over chance."),
    "survival_rate_intervals": Job(passengers.survival_rate_intervals, None,
                                   "Survival rate by class and sex with resampled 95% intervals."),
    "photo_manifest_audit": Job(photos.photo_manifest_audit, None,
                                "Manifest of every uploaded ZIP archive against the files that arrived."),
    "batch_detect": Job(photos.batch_detect, None,
                        "Every uploaded member through a supplied detector: boxes or an error per member."),
}
