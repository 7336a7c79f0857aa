SELECT id, label FROM vertex_labels WHERE label <= 8
