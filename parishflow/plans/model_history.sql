-- Every registered version, newest first (NULL times last, equal times by larger id).
SELECT id, version_name, fecha_entrenamiento, accuracy, f1, dataset_size
FROM ai_model_versions
ORDER BY fecha_entrenamiento DESC NULLS LAST, id DESC
