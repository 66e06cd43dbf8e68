"""Registry of the jobs available to the CLI, keyed by name."""

from modelyard.plans.images import classifier, folders, pixels
from modelyard.plans.images import loading as image_loading
from modelyard.plans.images import runs as image_runs
from modelyard.plans.points import dimensions, geometry
from modelyard.plans.ratings import (
    baselines,
    matrix,
    new_movies,
    profiles,
    recommenders,
)
from modelyard.plans.ratings import ingest as rating_ingest
from modelyard.plans.text import corpus, encoding, summaries, taggers
from modelyard.plans.text import loading as text_loading
from modelyard.plans.text import runs as tag_runs
from modelyard.plans.weekly import forecasts, panel, regression, saved_models
from modelyard.plans.weekly import ingest as weekly_ingest
from modelyard.streaming import jobs as streams

_JOB_FUNCTIONS = (
    forecasts.forecast_gradient_boosting,
    forecasts.forecast_randomized_trees,
    forecasts.forecast_stacked,
    forecasts.forecast_blend_four,
    forecasts.forecast_blend_lagged,
    forecasts.forecast_nonlinear,
    forecasts.compare_forecast_learners,
    forecasts.forecast_feature_importance,
    saved_models.train_forecast_trees,
    saved_models.forecast_saved_models,
    saved_models.explain_saved_models,
    saved_models.attribute_saved_forecasts,
    saved_models.tune_forecast_trees,
    weekly_ingest.ingest_weekly_files,
    panel.prepare_weekly_panel,
    panel.lag_weekly_panel,
    panel.describe_weekly_panel,
    panel.approximate_weekly_quartiles,
    panel.standardize_weekly_features,
    panel.assign_weekly_folds,
    panel.sample_training_weeks,
    regression.fit_count_regression,
    regression.tune_count_dispersion,
    regression.count_regression_cross_validation,
    regression.actual_vs_fitted_cases,
    regression.linear_cross_validation,
    regression.forecast_count_regression,
    baselines.rating_baseline_error,
    baselines.fit_rating_biases,
    rating_ingest.ingest_rating_files,
    rating_ingest.ingest_profile_files,
    matrix.rating_matrix_extent,
    matrix.standardize_ratings,
    matrix.split_ratings,
    profiles.viewer_profiles,
    profiles.movie_profiles,
    profiles.rating_side_features,
    recommenders.predict_ratings_factorized,
    recommenders.predict_ratings_hybrid,
    recommenders.tune_rating_model,
    recommenders.train_rating_factors,
    recommenders.score_pairs_saved_model,
    recommenders.score_pairs_saved_hybrid,
    recommenders.recommend_top_movies,
    new_movies.predict_new_movie_ratings,
    new_movies.score_new_movie_pairs,
    text_loading.load_text_files,
    text_loading.load_word_vector_file,
    corpus.top_corpus_words,
    corpus.train_word_vectors,
    corpus.word_map,
    encoding.ingest_word_vectors,
    encoding.word_index,
    encoding.corpus_statistics,
    encoding.padded_token_sequences,
    encoding.embedding_table,
    encoding.document_vectors,
    tag_runs.tag_micro_scores,
    tag_runs.tag_document_f1,
    tag_runs.tune_tag_threshold,
    tag_runs.export_tag_predictions,
    summaries.ingest_tagged_text,
    summaries.validate_tagged_text,
    summaries.tag_count_histogram,
    summaries.tag_vocabulary,
    summaries.tag_multi_hot,
    summaries.approximate_tag_vocabulary,
    taggers.train_text_tagger,
    taggers.tag_documents_pretrained,
    taggers.resume_text_training,
    taggers.evaluate_text_tagger,
    taggers.tag_documents_saved_models,
    taggers.fit_tag_word_weights,
    taggers.tag_documents_by_word_weights,
    image_loading.load_pixel_files,
    image_loading.load_image_folders,
    classifier.train_image_classifier,
    classifier.resume_image_training,
    classifier.classify_images,
    classifier.evaluate_image_classifier,
    classifier.image_saliency_masks,
    folders.select_image_files,
    folders.downsample_images,
    folders.mean_face,
    folders.eigenfaces,
    folders.face_coordinates,
    folders.face_reconstruction_error,
    pixels.ingest_pixel_rows,
    pixels.normalize_images,
    pixels.augment_images,
    pixels.image_filter_responses,
    pixels.top_filter_activations,
    image_runs.image_validation_curves,
    image_runs.image_confusion_matrix,
    dimensions.fit_dimension_regressor,
    dimensions.estimate_set_dimensions,
    dimensions.estimate_dimensions_by_spread,
    dimensions.estimate_clip_dimensions,
    geometry.ingest_point_sets,
    geometry.center_point_sets,
    geometry.point_neighbours,
    geometry.approximate_point_neighbours,
    geometry.neighbour_distance_spread,
    geometry.local_spectra,
    streams.stream_weekly_panel,
    streams.stream_movie_statistics,
    streams.stream_score_pairs,
    streams.stream_class_accuracy,
    streams.stream_encode_documents,
)

JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
