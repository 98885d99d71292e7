SELECT object_key, last_modified, octet_length(content) AS size_bytes,
    string_split(object_key, '/') AS path_segments, path_segments[-1] AS file_name,
    ends_with(object_key, '.zip') AS is_archive
FROM landing_objects
