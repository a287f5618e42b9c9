SELECT n.specialty_name,
       coalesce(o.total_encounters, 0) AS oltp_encounters,
       coalesce(s.total_encounters, 0) AS star_encounters,
       coalesce(o.total_encounters, 0) - coalesce(s.total_encounters, 0) AS encounter_loss,
       coalesce(orr.readmissions, 0) AS oltp_readmissions,
       coalesce(sr.readmissions, 0) AS star_readmissions,
       coalesce(sw.readmissions, 0) AS star_readmissions_as_written
FROM (SELECT specialty_name FROM oltp_encounters_by_specialty
      UNION SELECT specialty_name FROM star_encounters_by_specialty) n
LEFT JOIN oltp_encounters_by_specialty o USING (specialty_name)
LEFT JOIN star_encounters_by_specialty s USING (specialty_name)
LEFT JOIN oltp_readmissions orr USING (specialty_name)
LEFT JOIN star_readmissions sr USING (specialty_name)
LEFT JOIN star_readmissions_integer_key sw USING (specialty_name)
