SELECT *, repeat('0', greatest(4 - length(codigo_local_residencia), 0)) || codigo_local_residencia AS dtmn
FROM census
