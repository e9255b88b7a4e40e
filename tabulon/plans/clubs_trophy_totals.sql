SELECT clubs_name, count(*) AS clubs, sum(trophies_won.UCL)::BIGINT AS total_ucl,
       sum(trophies_won.Premier)::BIGINT AS total_premier, sum(trophies_won.Europa)::BIGINT AS total_europa,
       min(position_this_season) AS best_position
FROM club_rosters GROUP BY clubs_name
