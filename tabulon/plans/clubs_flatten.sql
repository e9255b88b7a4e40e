SELECT club_id, trophies_won.UCL AS ucl, trophies_won.Premier AS premier, trophies_won.Europa AS europa,
       CAST(len(players_famous) AS INTEGER) AS players, clubs_name, position_this_season
FROM club_rosters
