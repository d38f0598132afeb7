"""End-to-end jobs.  Each public job takes (spark, folder) -- the folder that
holds the input tables -- and returns its result as a DataFrame; jobs that also
write tables put them under the session's shared work folder."""
