SELECT request_id, path, step_count FROM loop_free_paths
